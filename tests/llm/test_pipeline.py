from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from daybook.llm import bpe


def prose(seed: int, words: int = 120) -> str:
    """Made-up text of random words."""
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghij", k=random.randint(3, 8))) for _ in range(words)) + "."


def test_the_whole_pipeline_keeps_clean_documents_and_nothing_else(spark, tmp_path):
    clean = [prose(n) for n in range(80)]
    item = prose(1000, 30)
    # Made up: the key was never in use.
    rows = [(n, text, "en", f"source{n % 3}") for n, text in enumerate(clean)]
    rows += [(100, clean[3], "en", "source1"), (None, clean[4], "en", "source1"), (5, clean[5], "en", "source1"),
             (101, "too short", "en", "source1"), (102, None, None, None), (103, f"{prose(7000)} {item} {prose(7001)}", "en", "source0"),
             (104, f"{prose(7002)} password=qwertzuiop1234 {prose(7003)}", "en", "source0")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids", "n_tokens"]
    ranks = corpus_pipeline.os.path.join(corpus_pipeline.os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = bpe.load_encoding(open(ranks, "rb").read())
    got = sorted((row["doc_id"], encoding.decode(np.frombuffer(row["ids"], "<u4").tolist())) for row in found.collect())
    assert got == [*enumerate(clean), (104, rows[-1][1].replace("qwertzuiop1234", "[secret]"))]
