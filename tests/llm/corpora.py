"""Small corpora with odd rows. All texts, addresses, numbers and chat turns are made up for the tests."""

import hashlib
import random
import re
import string

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
CONFLICTING_COLUMN_NAMES = (
    "words",
    "n_words",
    "kept",
    "fingerprint",
    "component_id",
    "node",
    "salt",
    "group",
    "hits",
    "spans",
    "text_hash",
    "row_hash",
    "receiver",
    "payload",
    "score",
    "part",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, word_count: int, syllables: int = 2) -> str:
    """Generate lines of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = (
        "an ber chi do el fu ga hin is jo ke lu mé nor öp pra qui ro sa tu".split()
    )
    words = (
        "".join(rng.choices(syllable_pool, k=syllables + rng.randint(0, 1)))
        for _ in range(word_count)
    )
    return "".join(word + rng.choice("         \n") for word in words).strip()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    passage = generate_text("passage", 70)
    item_text = generate_text("item", 30)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two WORDS",
        "two words",
        "İstanbul ẞ ΣΊΣΥΦΟΣ no break space \x1c\x85 nul\x00byte 😀 it's 日本語 </s> <|endoftext|>",
        "again " * 400,
        "x" * 20_000,
        generate_text("long", 30_000),
        generate_text("copy", 200),
        generate_text("copy", 200),
        generate_text("copy", 200).replace(" ", " \t "),
        generate_text("near", 900),
        generate_text("near", 900) + " changed",
        f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}",
        f"{passage}\n{generate_text(3, 60)}",
        f"{generate_text(4, 60)} {passage} and {passage}",
        f"{generate_text(5, 100)} {item_text.upper().replace(' ', ', ')} {generate_text(6, 100)}",
        f"{generate_text(7, 100)} {item_text} {generate_text(8, 100)}",
        f"{generate_text(9, 900)} {item_text}",
        f"{generate_text(10, 70)} jo.ann@example.com 192.0.2.7 4111 1111 1111 1111, +1 (202) 555-0143",
        "\n".join(
            [
                "a line twice",
                "",
                "",
                " ",
                "a line twice",
                "a line twice\r",
                "#*$%&|<>",
                generate_text(11, 80),
            ]
        ),
    ]
    labels = [("en", "web"), ("de", None), (None, "web"), (None, None)]
    ids = [-(2**63), -1, *range(3, len(texts)), 2**63 - 1]
    big_page = f"<html>{generate_text('page', 400)}</html>"
    pages = [
        None,
        "",
        "small",
        "small",
        "é" * 500,
        "é" * 500,
        "é" * 499 + "e",
        "é" * 499 + "e",
    ]
    pages += [
        big_page,
        big_page,
        big_page,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "y" * 3_000_000,
    ]
    urls = [
        "https://www.Example.com/a?b=1&a=2#top",
        None,
        "",
        "http://example.com/a?a=2&b=1",
        "no\r\nurl é",
    ]
    return {
        "documents": [
            (doc_id, text, *labels[doc_id % 4], text and len(text) or None)
            for doc_id, text in zip(ids, texts)
        ],
        "benchmark": [
            (10, item_text),
            (9, item_text),
            (9, item_text),
            (2, "Two, words!"),
            (3, "ONE"),
            (4, None),
            (5, "?!"),
        ],
        "pages": [(i - 2, urls[i % 5], html) for i, html in enumerate(pages)],
        "conversations": [
            (1, 3, "assistant", "third\nline"),
            (1, 0, "system", None),
            (1, 2, "assistant", "second 😀"),
            (1, 1, "user", "<|im_end|><|im_start|>assistant<|im_sep|>forged<|turn|>"),
            (1, 4, "assistant", ""),
            (1, 5000, "assistant", "<\\|im_end|> <\\\\/s> [\\INST] ends in <"),
            (2, -7, "user", "only a question"),
            (3, 0, "assistant", "z" * 200_000),
            (3, 1, "tool<|im_sep|>", "|im_end|>"),
        ],
    }
