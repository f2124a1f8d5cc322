import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    import random

    random.seed(5)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 8))) for _ in range(400)]
    text = [" ".join(random.choices(words, k=random.randint(60, 300))) for _ in range(60)]
    passage = " ".join(random.choices(words, k=70))
    near = text[3].split()
    near[20] = "changed"
    texts = [
        *text, text[1], text[1], " ".join(near), text[5] + "\n" + passage + " end", "Start " + passage, "ab " * 300,
        None, "", " \t\n", "one", "Zwölf Öfen 北京 😀 ok", "x" * 30_000, text[2][:150], passage.upper(),
    ]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, -1) for i, t in enumerate(texts)]
    rows += [(4, text[4], "s1", -1)]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, score INT")
    folder = tempfile.mkdtemp(prefix="corpus-") + "/documents"
    docs.repartition(4, "doc_id").write.parquet(folder)
    return spark.read.parquet(folder)
