"""Synthetic edge-case documents and pure-Python reference implementations of text splitting."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "words",
    "seed",
    "spans",
    "source",
    "rank",
    "score",
    "salt",
    "count",
    "odd.name",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def place(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "two  WORDS\n"),
    (6, "ÉCOLE école İstanbul ΟΔΟΣ straße  x  \n y 漢字 🙂🙂 \x00\x1c it's 12345 K"),
    (
        7,
        "aaaaaaaaaaa ababababab !!!!!!!!! a  \n\n<|endoftext|>\n\n b<|startoftext|>c <|ENDOFTEXT|>",
    ),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (9, generate_text(8, 60)),
    (10, generate_text(10, 40)),
    (10, generate_text(11, 70)),
    (None, generate_text(12, 50)),
    (None, generate_text(10, 40)),
    (-5, "again " * 300),
    (2**62, generate_text(13, 30_000)),
    (12, "x" * 20_000),
]
