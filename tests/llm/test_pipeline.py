from pyspark.sql.functions import lit

import corpus_pipeline
from issueclock.llm.tokenization import decode
from tests.llm.support import documents, edited, generate_text
from tests.support import create_df, values

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def write_data_dir(spark, data_dir, rows, labels):
    tables = {
        "documents": documents(spark, rows).withColumns(
            {"rank": lit(7), "spans": lit("mine")}
        ),
        "labels": create_df(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, ITEM)] if rows else []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100)]
    # Synthetic toxic documents, only some of which are labelled.
    toxic = [
        (doc_id, f"{generate_text(doc_id, 80)} idiot scum idiot")
        for doc_id in range(100, 120)
    ]
    edge_cases = [
        (None, generate_text("no id", 20)),
        (200, None),
        (201, ""),
        (202, generate_text("long", 30_000)),
    ]
    overlapping = [
        clean[3],
        (300, clean[0][1]),
        (301, edited(clean[1][1], 1, 2)),
        (302, f"{generate_text(302, 90)}|{PASSAGE}|"),
        (303, f"{generate_text(303, 90)}<{PASSAGE}>"),
        (304, f"{generate_text(304, 900)} {ITEM}"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(115)]
    data_dir = write_data_dir(
        spark, tmp_path, clean + toxic + edge_cases + overlapping, labels
    )

    result = decode(corpus_pipeline.run(spark, data_dir))
    expected = [
        edge_cases[0],
        *clean,
        *edge_cases[1:],
        overlapping[3],
        (303, f"{generate_text(303, 90)}<>"),
    ]
    assert values(result, "doc_id", "text", "n_chars", "rank", "spans") == [
        (doc_id, text, len(text or ""), 7, "mine") for doc_id, text in expected
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
