from collections import Counter
from hashlib import sha256

import corpus_pipeline
from gigboard.llm import tables
from tests.helpers import assert_same_rows, read_rows, rows_of
from tests.llm.helpers import (
    reference_jaccard_components,
    table,
    split_words,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    input_rows = [tuple(vars(doc).values()) for doc in read_rows(corpus, "documents")]
    edge_case_rows = [
        input_rows[1],
        (None, *input_rows[2][1:]),
        (2000, None),
        (2001, ""),
        (2002, input_rows[3][1].replace(".", ",", 1)),
    ]
    docs_df = table(
        spark,
        f"{tables.SCHEMAS['documents']}, score string, size string",
        input_rows + edge_case_rows,
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == tables.columns("documents") or name == "bpe"
        stage_outputs.append(docs_df.collect())
    quality_filtered, language_filtered, deduplicated, mixed, encoded = stage_outputs

    ids = {doc.doc_id for doc in quality_filtered}
    confusion = Counter(
        (label.quality, label.doc_id in ids) for label in read_rows(corpus, "labels")
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
    assert set(language_filtered) <= set(quality_filtered) and len(
        language_filtered
    ) >= 0.99 * len(quality_filtered)

    components = reference_jaccard_components(
        [doc[:2] for doc in language_filtered if doc.doc_id is not None], 5, "0.8"
    )
    assert (
        sorted(doc.doc_id for doc in deduplicated)
        == sorted({component_id for *_, component_id in components})
        != sorted(ids - {None})
    )

    n_words = [
        sum(len(split_words(doc.text)) for doc in rows)
        for rows in (deduplicated, mixed)
    ]
    copies_per_doc = Counter(doc.doc_id for doc in mixed)
    assert (
        abs(n_words[0] - n_words[1]) <= 10
        and len(copies_per_doc) < len(deduplicated)
        and max(copies_per_doc.values()) in (2, 3)
    )
    assert all(doc.n_chars == len(doc.text) for doc in mixed)
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256) for row in encoded],
        [(doc.doc_id, sha256(doc.text.encode()).hexdigest()) for doc in mixed],
    )


def test_stages_do_not_truncate_long_documents(spark, corpus):
    input_rows = [tuple(vars(doc).values()) for doc in read_rows(corpus, "documents")]
    text = "\n".join(
        text for _, text, lang, *_ in input_rows if lang == input_rows[0][2]
    )
    text *= 1_000_000 // len(text) + 1
    long_docs = [
        (doc_id, text, input_rows[0][2], "long", len(text)) for doc_id in (5000, 5001)
    ]
    filter_quality, filter_language, deduplicate, mix, encode = (
        stage for _, stage in corpus_pipeline.STAGES
    )

    def run_stage(stage, rows):
        return stage(
            spark, table(spark, tables.SCHEMAS["documents"], rows), corpus
        ).filter("doc_id >= 5000")

    assert sorted(rows_of(run_stage(filter_quality, input_rows + long_docs))) in (
        [],
        long_docs,
    )
    assert (
        sorted(rows_of(run_stage(filter_language, input_rows + long_docs)))
        == sorted(rows_of(run_stage(mix, long_docs)))
        == long_docs
    )
    assert rows_of(run_stage(deduplicate, long_docs)) == long_docs[:1]
    assert [row.decoded_sha256 for row in run_stage(encode, long_docs).collect()] == [
        sha256(text.encode()).hexdigest()
    ] * 2


def test_language_stage_drops_texts_without_letters_unless_corpus_is_unlabelled(
    spark, corpus
):
    rows = [
        (1, "some words", "en"),
        (2, "12 34", "en"),
        (3, None, None),
        (4, "more words", None),
    ]
    for input_rows, expected in (
        (rows, [1, 4]),
        ([row[:2] for row in rows], [1, 2, 3, 4]),
    ):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, table(spark, tables.SCHEMAS["documents"], input_rows), corpus
        )
        assert sorted(doc.doc_id for doc in filtered_df.collect()) == expected


def test_language_stage_drops_unknown_languages_and_keeps_high_quality_documents(
    spark, corpus
):
    # Synthetic Chinese, Finnish and gibberish samples.
    unknown_language_texts = [
        "今天天气很好，我们一起去公园散步，然后回家吃晚饭。",
        "Hyvää huomenta, tänään on kaunis päivä ja menemme yhdessä järvelle uimaan.",
        "xq zzk wvv",
    ]
    input_rows = [tuple(vars(doc).values()) for doc in read_rows(corpus, "documents")]
    docs_df = table(
        spark,
        tables.SCHEMAS["documents"],
        [*input_rows, *enumerate(unknown_language_texts, 5000)],
    )
    retained_ids = {
        doc.doc_id
        for doc in corpus_pipeline.keep_known_languages(
            spark, docs_df, corpus
        ).collect()
    }
    high_quality_ids = {
        label.doc_id for label in read_rows(corpus, "labels") if label.quality
    }
    assert high_quality_ids <= retained_ids <= {doc_id for doc_id, *_ in input_rows}


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        and result_df.isEmpty()
    )
