"""Edge-case test tables. All data, including the malformed JSON, is synthetic."""

import json
from datetime import date, timedelta

from tests.support import (
    HOUR_FOLDER,
    NOON,
    issue,
    message,
    message_json,
    make_stored_row,
)

VALID_PAYLOAD = message_json(1, 2)

# Deliberately malformed: none of these parses as exactly one strict JSON value.
MALFORMED_PAYLOADS = [
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD + VALID_PAYLOAD,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD} trailing",
    f"{VALID_PAYLOAD}}}",
    VALID_PAYLOAD.replace('"', "'"),
    '{"id": 1,}',
    '{"id": 1, "extra": NaN}',
    '{"id": 01}',
    '{"name": "raw\ttab"}',
    '{"extra": "\\q"}',
    f"\N{BYTE ORDER MARK}{VALID_PAYLOAD}",
    f"[{VALID_PAYLOAD},]",
    f"[{VALID_PAYLOAD}][{VALID_PAYLOAD}]",
]
NON_OBJECT_PAYLOADS = [
    "null",
    "7",
    '"text"',
    "[1]",
    f"[{VALID_PAYLOAD}, null]",
    f"[[{VALID_PAYLOAD}]]",
]
TIMESTAMPS = [
    None,
    "",
    "junk",
    "2023-02-30T00:00:00Z",
    "2024-2-3",
    " 2024-02-03",
    "0000-01-01",
]
TIMESTAMPS += [
    "2024-03-01",
    "2024-02-27T23:30:00-11:00",
    "2019-12-31T23:59:59.5Z",
    "1500-03-01",
]
TEXTS = [
    None,
    "",
    " ",
    "a b",
    "C++ Été foo_bar don't v1.20 错误",
    "bug BUG bug\r\nfix",
    "🐛 x² 𠮷𠮷",
]
TEXTS += ["word " * 511, "word " * 512, "crash\N{NO-BREAK SPACE}ui", "ｆｕｌｌ ui"]
LANGUAGES = [None, "", "Go", "Go ", "go", "Angular", "ANGULAR", "Other", "C++"]


def make_edge_case_tables():
    return {
        "repositories": _repositories(),
        "api_issues": _api_issues(),
        "search_pages": _search_pages(),
        "issue_pages": _issue_pages(),
        "repo_messages": _repo_messages(),
        "topic_records": _topic_records(),
        "landing_files": _landing_files(),
        "file_ledger": _file_ledger(),
        "stored_issues": _stored_issues(),
        "scoring_requests": _scoring_requests(),
        "run_scores": _run_scores(),
        "saved_models": _saved_models(),
    }


def _pick(options, number):
    return options[number % len(options)]


def _make_edge_case_issue(number):
    fields = {"title": _pick(TEXTS, number), "body": _pick(TEXTS, number // 3)}
    if number % 4 == 0:
        fields["closed_at"] = _pick(TIMESTAMPS, number // 4)
    return issue(number, days=number % 13 - 2, **fields)


def _repositories():
    creation_dates = [
        "2020-01-01",
        "2022-12-31T23:59:59Z",
        "2021-06-01",
        "2023-01-01",
        None,
    ]
    return [
        (
            n,
            f"r{n}",
            f"o/r{n}",
            _pick(LANGUAGES, n),
            _pick([None, 3, 3, 9], n),
            _pick(creation_dates, n),
        )
        for n in range(60)
    ]


def _api_issues():
    items = [
        {
            **_make_edge_case_issue(n),
            "repo_id": 5 if n % 2 else n % 70,
            "state": _pick(
                ["closed"] * 6 + ["open", "open", "open", "Closed", None], n
            ),
            "pull_request": _pick([None] * 15 + ["null", "{}"], n),
        }
        for n in range(-20, 1000)
    ]
    return items + items[:40] + [items[23]] * 300


def _search_pages():
    def make_page(*repo_ids, **fields):
        items = [
            {"id": n, "full_name": f"o/r{n}", "stargazers_count": n, **fields}
            for n in repo_ids
        ]
        return json.dumps({"items": items})

    crawls = [
        {
            1: make_page(0, 1, 1),
            2: make_page(),
            3: make_page(2, 3, language=None),
            4: '{"items": [{}]}',
        },
        {0: make_page(4), 1: make_page(0, language="Go"), 3: make_page(5)},
        {2: make_page(6)},
        {page: make_page(page) for page in range(1, 13)},
    ]
    for invalid_payload in [
        None,
        "",
        "[]",
        '{"message": "limit"}',
        '{"items": null}',
        '{"Items": []}',
    ]:
        crawls.append({1: make_page(7), 2: invalid_payload, 3: make_page(8)})
    crawls.append({1: make_page(9) + make_page(9)})
    rows = [
        (crawl_id, page, NOON - timedelta(days=30 * (crawl_id // 2)), payload)
        for crawl_id, pages in enumerate(crawls)
        for page, payload in pages.items()
    ]
    return rows + rows[:3]


def _issue_pages():
    issue_page = json.dumps(
        [
            _make_edge_case_issue(4),
            {"id": 5},
            {"id": 6, "body": None},
            issue(1),
            issue(1),
        ]
    )
    pr_page = json.dumps(
        [issue(7, pull_request=None), issue(8, pull_request={"merged": True})]
    )
    nested_pr_key_page = json.dumps(
        [issue(9, body='"pull_request": 1', user={"pull_request": {}})], indent=2
    )
    pages_by_repo = [
        {1: issue_page, 2: pr_page, 3: nested_pr_key_page, 4: " [ ]\n", 5: issue_page},
        {-1: issue_page, 0: "[]", 1: issue_page, 3: issue_page},
        {2: issue_page},
        {0: issue_page},
        {1: pr_page},
    ]
    for invalid_payload in [
        None,
        "",
        "null",
        VALID_PAYLOAD,
        issue_page[:-1],
        issue_page + issue_page,
        issue_page[:-1] + ",]",
    ]:
        pages_by_repo.append({1: nested_pr_key_page, 2: invalid_payload, 3: issue_page})
    rows = [
        (repo_name, crawl_id, page, NOON, payload)
        for repo_id, pages in enumerate(pages_by_repo)
        for crawl_id, repo_name in [
            (0, f"o/r{repo_id}"),
            (3, f"o/r{repo_id}"),
            (1, f"O/R{repo_id}"),
        ]
        for page, payload in pages.items()
    ]
    return rows + rows[:6]


def _repo_messages():
    issue_lists = [
        [_make_edge_case_issue(n) for n in range(start, start + 30)]
        for start in range(0, 60, 12)
    ]
    issue_lists += [
        None,
        [],
        [None, issue(None), issue(3), issue(3, title="edited", state=None)],
    ]
    return [
        message(
            message_id=n,
            collected_at=NOON - timedelta(hours=n % 3),
            language=_pick(LANGUAGES, n),
            stars=_pick([None, 4], n),
            closed_issues=issues,
        )
        for n, issues in enumerate(issue_lists)
    ]


def _topic_records():
    valid_payloads = [
        VALID_PAYLOAD,
        VALID_PAYLOAD,
        "{}",
        '{"id": 2, "closed_issues": null}',
        f" \r\n{VALID_PAYLOAD}\n",
    ]
    edge_case_message = message(*map(_make_edge_case_issue, range(50)), id=3)
    valid_payloads.append(json.dumps(edge_case_message, indent=1, ensure_ascii=False))
    payloads = [
        *valid_payloads,
        None,
        "",
        " \t\r\n",
        *MALFORMED_PAYLOADS,
        *NON_OBJECT_PAYLOADS,
        *valid_payloads,
    ]
    timestamps = [
        NOON,
        NOON + timedelta(minutes=59),
        NOON - timedelta(days=40, hours=12, seconds=1),
    ]
    return [
        (n % 2, n // 2, _pick(timestamps, n), payload)
        for n, payload in enumerate(payloads)
    ]


def _landing_files():
    contents = [
        VALID_PAYLOAD,
        f"{VALID_PAYLOAD}\n\noops\n{VALID_PAYLOAD}\n{{\n",
        f"\r\n{VALID_PAYLOAD}\r\n \t\r\n{{}}\r\n{message_json(3)}",
        f"\n {json.dumps([message(*map(_make_edge_case_issue, range(50))), {}], indent=2)}\n",
        json.dumps(message(issue(4, body="a\N{LINE SEPARATOR}b")), ensure_ascii=False),
        json.dumps(message(issue(5)), indent=2),
        f"[{VALID_PAYLOAD}]\n[{VALID_PAYLOAD}]",
        f"[]\n{VALID_PAYLOAD}",
        "",
        " \n",
        "[]",
        *MALFORMED_PAYLOADS,
        *NON_OBJECT_PAYLOADS,
    ]
    files = {
        f"{HOUR_FOLDER}/git_data+0+{n}.json": content
        for n, content in enumerate(contents)
    }
    for path in [
        "topics/git_data/year=2025/by hand/réexport 1%20.json",
        "topics/git_data/year=2025/month=1/xday=03/hour=99/hour=01/month=07.json",
        "topics/git_data/year=2024/month=12/a.json",
        "topics/git_data_test/year=2025/a.json",
        "topics/gitXdata/year=2025/a.json",
        f"{HOUR_FOLDER}/a.JSON",
        f"{HOUR_FOLDER}/a.json.tmp",
    ]:
        files[path] = VALID_PAYLOAD
    return [
        (path, NOON - timedelta(hours=len(text)), text) for path, text in files.items()
    ]


def _file_ledger():
    make_path = f"{HOUR_FOLDER}/git_data+0+{{}}.json".format
    lines = [
        f" {make_path(0)}\r",
        make_path(0),
        f"{make_path(1)}\t\n",
        make_path(2) + make_path(3),
        "",
        "\r",
        "gone.json",
    ]
    return [
        (line,)
        for line in [*lines, f"{HOUR_FOLDER}/a.JSON", f"{make_path(4)}\r{make_path(5)}"]
    ]


def _stored_issues():
    rows = [
        make_stored_row(
            n,
            days=_pick([None, -40, 0, 0, 1, 2, 3, 5, 6, 8, 9, 30, 4000], n),
            issue_id=_pick([None, n, n % 20, 7], n),
            title=_pick(TEXTS, n),
            body=_pick(TEXTS, n // 5),
            language=_pick(LANGUAGES, n),
            stars=_pick([None, 0, 0, 1, 7, 7, 4095, 4096, 10**6, -3], n // 2),
            duration_class=_pick([None, 0, 1, 1, 2, 3, 5], n),
        )
        for n in range(300)
    ]
    singleton_group_row = make_stored_row(
        300, language="Zig", duration_class=4, created_at=date(1970, 1, 1)
    )
    same_class_rows = [
        make_stored_row(301 + n, days=n, language="Ada", duration_class=9)
        for n in range(3)
    ]
    return [*rows, singleton_group_row, *same_class_rows]


def _scoring_requests():
    rows = [
        (
            n,
            NOON + timedelta(hours=n),
            _pick(TEXTS, n),
            _pick(TEXTS, n // 7),
            _pick(LANGUAGES, n),
        )
        for n in range(80)
    ]
    return [*rows, (80, NOON - timedelta(days=9), " ", "?", None)]


def _run_scores():
    probabilities = [0.0, 0.1, 0.1, 0.5, 1.0, 0.2, 1e-300]
    rows = [
        (
            "ties",
            _pick([1, 2, 3, 5, None, 6], n),
            *[_pick(probabilities, n * k // 3) for k in range(1, 6)],
        )
        for n in range(120)
    ]
    rows += [("uniform", 1 + n % 5, *[0.2] * 5) for n in range(11)]
    rows += [
        ("Uniform", 2, 0.0, -0.0, 0.0, 0.0, 0.0),
        ("Uniform", 3, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    rows += [
        ("one class", 4, 0.1, 0.2, 0.3, 0.4, 0.0),
        ("unlabelled", None, *[0.2] * 5),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _saved_models():
    vocabularies = {
        (1, "Production"): ["fix"],
        (2, "Production"): [
            "bug",
            "été",
            "ui",
            "word",
            "错误",
            "𠮷𠮷",
            "ｆｕｌｌ",
            "unseen",
        ],
        (3, "None"): [],
    }
    rows = []
    for (version, stage), terms in vocabularies.items():
        features = [("term", term) for term in terms] + [
            ("language", "Go"),
            ("language", "Other"),
        ]
        for idx, (feature_type, feature) in enumerate(features):
            idf = 1.5 + idx if feature_type == "term" else 1.0
            weights = [(idx * 7 + k * k * version) % 11 / 4 - 1 for k in range(5)]
            rows.append((version, stage, feature_type, feature, idf, *weights))
        rows.append((version, stage, "intercept", "", 1.0, 0.0, 0.5, 0.5, -900.0, 0.25))
    return rows
