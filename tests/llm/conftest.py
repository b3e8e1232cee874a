import os

import pytest

from churnscope.llm.jobs import tokenizer_file

# Made-up texts with odd cases: null, empty, white space only, no letters, specials, long, repeats.
TEXTS = [None, "", "  \n\t ", "123 --- !!", "The cat sat on the mat and looked at the moon.",
         "The cat sat on the mat and looked at the moon.", "it's  'LL\n\n\n don't\tstop ",
         "a \n<|endoftext|> b<|startoftext|>", "\x1c\x1d a\x85b \u3000x \x00 z", "ÀÉ Straße ΣΑΣ ﬁ Å é ½ ² \u0301x",
         "日本語の文 text 🙂🙂", "word " * 3000, "x" * 20000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with repeated and null ids and columns named like results."""
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "en", 4), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_tokens int").repartition(3)


@pytest.fixture(scope="session")
def empty_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def reference_ids(path, text):
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
