"""Synthetic texts for tests."""

from random import Random

from pyspark.sql import DataFrame, Row

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "a",
    "Two words",
    "TWO  words",
    "They're sure I'll've gone; it's 'em, isn't it?  \n\n  Yes.   ",
    "naïve ÉCOLE straße İstanbul ſ K",
    "日本語のテキスト、そして中文。 😀👩‍👩‍👧 \U00011de0\u0c5c\u088f x",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "nul\x00inside 1234567890 3.14e-10 ½",
    "before<|endoftext|>after <|endoftext|><|endoftext|> <|endof",
    "same line\nsame line\r\nsame line\n \n \n",
    "=" * 3000,
    "ab" * 900,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds have no passage in common."""
    rng = Random(seed)

    def generate_word(index: int) -> str:
        letters = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeioué")
            for _ in range(rng.randint(1, 4))
        )
        return letters + (
            ".\n" if index % 36 == 35 else ". " if index % 12 == 11 else " "
        )

    return "".join(map(generate_word, range(num_words))).rstrip(". \n") + "."


def in_id_order(result: DataFrame) -> list[Row]:
    return sorted(result.collect(), key=lambda row: row.doc_id)
