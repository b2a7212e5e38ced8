import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, sort_rows, generate_text, table
from warpweft.frames import create_small_df
from warpweft.storage import write_table

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_TEXT = generate_text("item", 25)


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes the input tables for the given documents and returns their directory."""

    def write_corpus(rows):
        labels = [(doc_id, int("#" not in (text or ""))) for doc_id, text, *_ in rows]
        table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        create_small_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_its_target_rows(spark, corpus):
    clean_rows = [(n, generate_text(n, 60), "aa", None) for n in range(200)] + [
        (None, generate_text("long", 30_000), None, "web")
    ]
    bad_rows_by_stage = {
        "language_id": [
            (300 + n, text, None, "web")
            for n, text in enumerate([*EDGE_CASE_TEXTS[:3], generate_text(0, 80, "cc")])
        ],
        "quality_rules": [
            *(
                (400 + n, generate_text(-n - 1, 60).replace(" ", "# "), "aa", "web")
                for n in range(30)
            ),
            (450, generate_text("short", 20), "aa", "web"),
            (451, "ka ki ku " * 40, "aa", "web"),
        ],
        "simhash_near_dedup": [
            clean_rows[0],
            (500, clean_rows[1][1].upper(), "aa", "web"),
            (None, clean_rows[2][1], "aa", "web"),
        ],
        "benchmark_decontamination": [
            (
                600,
                f"{generate_text('before', 70)} {BENCHMARK_TEXT} {generate_text('after', 9)}",
                "aa",
                "web",
            )
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    folder = corpus(rows)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs_df.columns
    extra_values = ("extra",) * (len(docs_df.columns) - 4)

    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = write_table(stage(spark, docs_df, folder), f"{folder}/{name}")
        for bad_row in bad_rows_by_stage[name]:
            rows.remove(bad_row)
        assert docs_df.columns == columns
        assert sort_rows(docs_df.collect()) == sort_rows(
            row + extra_values for row in rows
        ), name
    encoded_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, folder).filter(
        "n_tokens >= 60"
    )
    assert sort_rows(encoded_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in clean_rows
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [3, 3]),
        ("quality_rules", [3, 3]),
        ("simhash_near_dedup", [0, 3]),
        ("benchmark_decontamination", [0, 1, 2, 3, 3, None]),
        ("bpe_encoding", [0, 1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_null_blank_and_duplicate_rows_without_language(
    spark, corpus, name, ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (3, generate_text(3, 60)),
        (3, generate_text(3, 60)),
        (None, None),
    ]
    folder = corpus([(*row, None, None) for row in rows])
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert sort_rows(result_df.select("doc_id").collect()) == sort_rows(zip(ids))


def test_empty_tables_pass_through_every_stage(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus([]))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
