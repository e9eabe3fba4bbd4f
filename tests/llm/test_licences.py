import pytest
from pyspark.sql.functions import lit

from issueclock.llm import queries
from issueclock.llm.licences import fit_licence_model, scan_licences
from tests.llm.support import assert_no_python_udfs, documents, generate_text
from tests.support import collect_dicts, create_df, get_executed_plan, read_rows, values

# Synthetic paragraphs that are not in the classifier's training data.
UNSEEN_LICENCE_CASES = {
    "The parser is released under the terms of the MIT licence.": "MIT",
    "Copyright 1999 Acme. All rights reserved. Licensed under the Apache License 2.0": "Apache",
    "Our tool is distributed under the GNU General Public License v2 or later.": "GPL",
    "It is made available under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Photo by Kim, shared under CC BY-SA 4.0.": "CC-BY-SA",
    "Figure 2 is used under CC BY 4.0": "CC-BY",
    "© 2031 Example Press — ALL RIGHTS RESERVED": "proprietary",
    "He renewed his driving license at the public office.": "unknown",
    "The Apache nation defended its rights.": "unknown",
    "A professor at MIT released the software.": "unknown",
    "Licensed under the Frobnicate Community License.": "unknown",
}
KNOWN_LICENCE_CASES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(spark)


def test_classifies_unseen_text_as_licence_family_or_unknown(spark, model):
    scanned_df = scan_licences(
        documents(spark, list(enumerate(UNSEEN_LICENCE_CASES))), model
    )
    assert dict(values(scanned_df, "text", "licence")) == UNSEEN_LICENCE_CASES


def test_detects_known_notices_without_shuffle(spark, data_root, model):
    data_dir = f"{data_root}/sf0.01"
    scanned_df = scan_licences(queries.read_table(spark, data_dir, "documents"), model)
    assert values(scanned_df, "doc_id", "licences") == sorted(
        (
            row["doc_id"],
            sorted(
                family
                for phrase, family in KNOWN_LICENCE_CASES.items()
                if phrase in row["text"]
            ),
        )
        for row in read_rows(data_dir, "documents")
    )
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_handles_edge_case_documents(spark, model):
    long_text = f"{generate_text('long', 50_000)} Released under the MIT License. {generate_text('more', 500)}"
    repeated_notice = (
        "All rights reserved.\n\nLicensed under the BSD License\nAll rights reserved."
    )
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, repeated_notice),
        (3, repeated_notice),
    ]
    scanned_df = scan_licences(
        documents(spark, rows).withColumn("licences", lit(0)), model
    )
    assert values(
        scanned_df.selectExpr("*", "notices.paragraph"),
        "doc_id",
        "licences",
        "paragraph",
    ) == [
        (None, ["MIT"], [0]),
        (1, [], []),
        (2, [], []),
        *[(3, ["BSD", "proprietary"], [0, 2, 3])] * 2,
    ]
    assert scan_licences(documents(spark, []), model).collect() == []


def test_learned_notice_without_template_match_is_reported_as_unconfirmed(spark):
    rows = [
        ("MIT", f"{generate_text(seed, 3)} expat terms apply") for seed in range(60)
    ] + [(None, None)]
    custom_model = fit_licence_model(
        spark, create_df(spark, "family string, paragraph string", rows)
    )
    (row,) = collect_dicts(
        scan_licences(documents(spark, [(1, "Expat terms apply.")]), custom_model)
    )
    assert [(notice["family"], notice["confirmed"]) for notice in row["notices"]] == [
        ("MIT", False)
    ]
    assert row["licence"] == "unknown"
