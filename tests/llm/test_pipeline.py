"""The corpus pipeline on a few invented texts, against what each stage should leave."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm import bpe


def test_pipeline_keeps_one_clean_row_of_each_text(spark, tmp_path):
    prose = "the {} brown fox jumps over the lazy dog while seven grey geese watch from the old stone wall near {}"
    places = "river bridge market harbour forest garden castle tower meadow island village chapel".split()
    # Clearly different texts, so that only the planted copies are near duplicates.
    texts = [" ".join(f"{word}{i}" for word in prose.format(place, place).split()) for i, place in enumerate(places)]
    item = "which purple kettles sang beneath the frozen lighthouse at dawn"
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(20, texts[0]), (21, texts[1].replace(" ", "  ")), (22, f"{texts[2]} {item} {texts[3]}"), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    library = Tokenizer.from_file(os.path.join(os.path.dirname(bpe.default_vocabulary()), "byte_bpe_50k.json"))
    found = sorted((r.doc_id, r.token_ids, r.decodes_exactly) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found == [(i, library.encode(text, add_special_tokens=False).ids, True) for i, text in enumerate(texts)]
