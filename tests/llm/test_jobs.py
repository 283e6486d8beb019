import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationlake.llm import jobs, jobs_sql
from stationlake.llm.tables import SCHEMAS, read_corpus
from stationlake.llm.tasks import checkpoint_and_cleanup
from tests.llm.support import documents, generate_random_words, table, words_of
from tests.support.compare import assert_same_rows, collect_rows


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize(
    "job", [jobs.document_repeat_removals, jobs.document_similarity_groups]
)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            getattr(jobs_sql, f"{job.__name__.upper()}_SQL")
        ).to_arrow_table()
    actual = job(spark, corpus_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [job for name, job in vars(jobs).items() if name.startswith("document_")]
)
def test_empty_input_returns_no_rows(spark, empty_dir, together, job):
    def assert_empty_result(job) -> None:
        assert job(spark.newSession(), empty_dir).collect() == []

    together(assert_empty_result)


def test_pipeline_and_chat_formatting_handle_empty_tables(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
    assert (
        jobs.conversation_digests(
            read_corpus(spark, empty_dir, "conversations")
        ).collect()
        == []
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words))

    clean_texts = [generate_text(200) for _ in range(40)]
    passage = generate_text(60)
    benchmark_text = generate_text(15)
    low_quality_texts = [generate_text(50).replace(" ", "### ") for _ in range(20)]
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} coda",
        f"{generate_text(99)} {passage}",
        f"{passage} {generate_text(90)}",
        passage,
    ]
    injected_texts.append(f"{generate_text(80)} {benchmark_text}")
    texts = [
        *clean_texts,
        *low_quality_texts,
        None,
        "",
        *injected_texts,
        generate_text(70),
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )
    extra_columns = {
        name: F.lit(name)
        for name in ("quality_score", "rest", "n_words", "leaks", "places", "odd.name")
    }
    extra_columns |= {
        "when": F.current_timestamp(),
        "nested": F.create_map(F.lit("key"), F.array(F.lit(1.5))),
    }
    docs = documents(spark, texts, [*range(68), None]).withColumns(
        {"n_chars": F.length("text"), **extra_columns}
    )

    expected_ids = {*range(68), None}
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(40, 62), [62, 63], [66], [67]], strict=False
    ):
        docs = checkpoint_and_cleanup(stage(spark, docs, data_dir))
        expected_ids -= set(removed_ids)
        rows_by_id = {row["doc_id"]: row for row in collect_rows(docs)}
        assert (set(rows_by_id), docs.dtypes) == (expected_ids, expected_dtypes)
    assert [len(words_of(rows_by_id[doc_id]["text"])) for doc_id in (64, 65)] == [
        159,
        90,
    ]
    assert [rows_by_id[doc_id]["text"] for doc_id in range(40)] == clean_texts
    for row in rows_by_id.values():
        assert row["n_chars"] == len(row["text"]) and all(
            row[name] == name for name in list(extra_columns)[:-2]
        )
    encoded = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert {
        row["doc_id"] for row in encoded if 0 < row["n_tokens"] == len(row["token_ids"])
    } == expected_ids
