"""Small corpora that the tests build. All texts are made up."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, count: int, prefix: str = "w") -> str:
    """``count`` words drawn from 512 that start with ``prefix``."""
    return " ".join(prefix + "".join(rng.choices("klmn", k=4)) + rng.choice("ae") for _ in range(count))


def odd_rows() -> list[tuple]:
    """Documents with nulls in every column, empty and very long texts, ties,
    repeated rows, near copies and all kinds of white space."""
    rng = random.Random(3)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = [*base, None, "", "   \n\t", "one", "two words", base[0], base[0].upper(),
             base[1] + " tail", "new " + base[2], base[3].replace(" ", "\n", 3),
             "a b \x0bc\x0cd\re\nf g", "\U0001f600 grüße 你好 " + base[4],
             sentence(rng, 30_000), "x" * 50_000, "same line\nsame line\n\nsame line\n" * 5,
             base[5] + " " + base[5], "# * $ % & | < > end"]
    rows = [(i * 3, text, ("en", "de", None)[i % 3], ("web", "books", None, "news")[i % 4],
             None if text is None else len(text)) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, base[6], None, None, None), (None, None, None, None, None)]
