"""Check that no job started by license scanning, mixing or chat formatting runs Python on executors."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gigboard.llm import tables
from gigboard.llm.chat import ChatTemplate, compact_events, render_conversations
from gigboard.llm.licenses import scan_licenses
from gigboard.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix


def licenses(docs):
    return scan_licenses(docs.selectExpr("source AS repo", "lang AS path", "text"))


def mixing(docs):
    return apply_mix(plan_mix(docs, assign_cyclic_weights(docs, (2, 1))))


def chat(docs):
    columns = [
        "doc_id AS conv_id",
        "0 AS turn",
        "0 AS message_id",
        "0 AS seq",
        "'message' AS kind",
        "lang AS role",
    ]
    return render_conversations(
        compact_events(docs.selectExpr(*columns, "text")), ChatTemplate()
    )


@pytest.mark.parametrize("operator", [licenses, mixing, chat])
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, corpus, monkeypatch, capsys, operator
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), write_parquet(writer, path)),
    )
    operator(tables.read(spark, corpus, "documents")).explain()
    plans = capsys.readouterr().out
    assert "text:string" in plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )
