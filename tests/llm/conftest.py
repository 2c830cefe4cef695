import json
import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.llm.bpe import Codec

sys.path.insert(0, str(Path(__file__).resolve().parent))
from texts import prose

@pytest.fixture(scope="session")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return json.load(f)


@pytest.fixture(scope="session")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts; columns named like the operators' own."""
    texts = [None, "", " \n\t ", "a", "a", prose(1, 400), prose(1, 400), "x" * 30_000, "Über  uns\r\n　<|endoftext|>!"]
    rows = [(i, t, None if i == 3 else f"site{i % 3}", "en" if i % 2 else None) for i, t in enumerate(texts)]
    rows += [(5, texts[5], "site1", "en"), (None, "no id here", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return (df.withColumn("n_chars", F.length("text").cast("long")).withColumn("doc", F.lit(1))
            .withColumn("found", F.lit(2)).withColumn("score", F.lit(3)))
