"""The corpus pipeline, stage by stage, on odd tables."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.packing import tokenizer_path
from quarry.llm.scans import written


def test_stages_keep_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, odd_dir), "stage")
        sizes.append(docs.select("doc_id").distinct().count())
        assert docs.columns == columns or name == "packing"
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] == sizes[5]


def test_stages_take_empty_tables_and_more_columns(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long, digest string"
    one = spark.createDataFrame([(None, "some words", None, None, None, "x")] * 2, kind)
    for docs, n in ((one.limit(0), 0), (one, 1)):
        for _, stage in corpus_pipeline.STAGES:
            docs = written(stage(spark, docs, ""), "stage")
        assert docs.count() == n


def test_sequences_can_be_read_from_the_result(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = {i: f"text number {i} " * (i * 40 + 1) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sequences, found = {}, {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequence = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(sequence)
        sequence += r.ids
        found.setdefault(r.doc_id, {})[r.piece] = r.ids
    assert max(map(len, sequences.values())) <= 4096
    for i, text in texts.items():
        assert sum((found[i][k] for k in sorted(found[i])), []) == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
