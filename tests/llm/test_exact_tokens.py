"""Token counts and ids against the tokenizer's own library, on texts made up of awkward parts."""

import os
import random
import subprocess
import sys
import textwrap
import zlib

import numpy as np
import tokenizers

from tallybus.llm import packing, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = [
    "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|", "<|startoftext|>", "<|", "|>", "İ", "İstanbul", "DİYARBAKIR'I", "ß", "É", "é", "Å", "İ",
    "Don't", "it'S", "WORLD", "word", "42", "x_1", "naïve", "日本語", "한국", "👍🏽", "ﬁ", " ", "‍", "́", *",.;:!?'\"()[]<>|-_/&#", *"  \n\t",
]


def test_ids_and_counts_equal_the_library(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(4000)] + [None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").repartition(3)
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    ids = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counted = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs, TOKENIZER, words_apart=True).collect()}
    cut = {r["doc_id"]: r["ids_crc32"] for r in packing.cut_documents(docs, TOKENIZER).collect()}
    wrong = [texts[k] for k, x in enumerate(ids) if counted[k] != len(x) or cut[k] != zlib.crc32(np.array([*x, 0], "<u4").tobytes())]
    assert wrong == []


def test_workers_need_no_package(tmp_path):
    """Executors that have only PySpark, NumPy, pandas and Arrow can identify languages and pack."""
    code = f"""
        import sys
        sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))!r})
        from tallybus.llm import language, packing
        from tallybus.session import build_session
        spark = build_session("local[2]", shuffle_partitions=2)
        def importable(rows):
            import importlib.util
            yield importlib.util.find_spec("tallybus") is not None
        assert spark.sparkContext.parallelize([0], 1).mapPartitions(importable).collect() == [False]
        docs = spark.createDataFrame([(k, "some words here", "en") for k in range(9)], "doc_id int, text string, lang string")
        found = language.identify_languages(docs, language.fit_language_model(docs)).collect()
        assert [r["lang_pred"] for r in found] == ["en"] * 9
        assert packing.pack(packing.cut_documents(docs, {TOKENIZER!r})).count() == 9
    """
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", textwrap.dedent(code)], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
