"""Test jobs against their SQL definitions, and the corpus pipeline end to end."""

import duckdb
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    get_sample_dir,
    make_df,
)
from wardmill.definitions import build_definition_sql
from wardmill.llm import jobs
from wardmill.llm.__main__ import main
from wardmill.session import materialize


@pytest.mark.parametrize("job", [jobs.rule_verdicts, jobs.near_duplicate_groups])
def test_job_matches_sql_definition(spark, job):
    data_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(build_definition_sql(job.__name__)).to_arrow_table()
    assert_tables_equal(job(spark, data_dir), expected)


def write_corpus(spark, data_dir, doc_rows: list, benchmark_rows: list) -> str:
    docs = documents(spark, doc_rows).withColumn("n_chars", length("text").cast("long"))
    tables = {
        "documents": with_conflicting_columns(docs),
        "benchmark": make_df(spark, "item_id long, text string", benchmark_rows),
        "labels": make_df(spark, "doc_id long, toxic int", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic.
    item, email = prose(500, 30), "ana@example.org"
    texts = dict(enumerate(map(prose, range(60))))
    texts |= {doc_id: prose(doc_id).replace(" ", "## ") for doc_id in range(60, 80)}
    texts |= {
        80: None,
        81: "",
        82: prose(1),
        83: replace_random_words(prose(2), 1, 0),
        None: prose(600),
    }
    texts |= {
        84: f"{prose(84)} {item}",
        85: f"{prose(85)} {email}",
        86: prose(86, 30_000),
    }
    data_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (3, texts[3])], [(0, item)]
    )

    docs, remaining_ids = jobs.read_table(spark, data_dir, "documents"), set(texts)
    dropped_ids_by_stage = [set(range(60, 82)), {82, 83, None}, {84}, set()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_docs.dtypes
        assert set(collect_sorted_rows(docs, "doc_id", "kept", "a.b")) == {
            (n, "mine", "mine") for n in remaining_ids
        }
    final_rows = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in final_rows if text != texts[doc_id]] == [85]
    assert len(final_rows) == len(remaining_ids) and all(
        len(text) == n_chars for _, text, n_chars in final_rows
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {row.doc_id for row in pieces.collect()} == remaining_ids


def test_cli_writes_padded_sequences(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [" a" * 1500, " a" * 99], [])
    main(["training_sequences", data_dir, f"{data_dir}/sequences"])
    sequences = spark.read.parquet(f"{data_dir}/sequences").select(
        "n_tokens", length("ids")
    )
    assert collect_sorted_rows(sequences) == [(577, 4096), (1024, 4096)]


def test_pipeline_handles_empty_corpus_and_restores_session_config(spark, tmp_path):
    session = spark.newSession()
    assert (
        corpus_pipeline.run(session, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
    assert session.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None
