"""Made-up documents for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, n bigint"
SYLLABLES = ["ba", "co", "di", "fu", "ge", "lo", "mi", "nu", "pe", "ra", "si", "to"]


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)) + "."


def documents(spark, n=60, seed=1):
    """Plain texts of several lines, then odd ones: null, empty, blank, one word, a very long one, repeated rows."""
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(5, 30)) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    texts += [None, "", " \n\t ", "one", "two  words ", "naïve 漢字 🎉 <|endoftext|>\r\n  x", sentence(rng, 30_000), texts[0]]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, None, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], rows[-2]], SCHEMA)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
