"""Made-up documents for the corpus tests, with the odd rows a real table may hold."""

from __future__ import annotations

import random

# "row", "key" and "size" clash with names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, key int, size int"


def texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) for _ in range(n)]

    out: list[str | None] = [" ".join(prose(rng.randint(1, 300))) for _ in range(60)]
    passage, base = prose(45), prose(260)
    for _ in range(8):  # a passage that several texts share
        out.append(" ".join(prose(rng.randint(0, 40)) + passage + prose(rng.randint(0, 40))))
    for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9, 14):  # near copies of one text
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append("\n".join((" ".join(copy[:100]), "\t ".join(copy[100:]))))
    out += [" ".join(passage + ["x"] + passage), " ".join(["same"] * 70)]  # repeats in itself
    out += [None, None, "", "", "  \n", "One", "one", "Two Words", "two words", "Ä ä",
            "a b c", "\U0001f600 \U0001f600 z", "word  two   spaces \n ", "<|endoftext|> end"]
    out.append(" ".join(prose(9000)))  # a long text
    return out


def documents(spark):
    rows = [(i * 3 % 1000, t, "en", ("a", "b", None, "c")[min(i % 5, 3)], len(t or ""), 1, 2, 3)
            for i, t in enumerate(texts())]
    rows += [rows[4], rows[4], rows[61], (None, rows[5][1], None, None, None, None, None, None),
             (rows[7][0], "another text under a doc_id that is taken", "en", "a", 1, 1, 2, 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def as_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)
