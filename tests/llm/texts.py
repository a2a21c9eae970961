"""Document builders for the corpus tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's  two   spaces,\n\n\na break \n and a tail  ",
    "no  break  em　 wide\u0085 next  line\x1c sep",
    "é ́ ΟΔΥΣΣΕΥΣ İstanbul ǅ ß",
    "日本語 のテキスト 🙂 👩‍👩‍👧 “quoted” — dash",
    "end  <|endoftext|>  <|startoftext|>start",
    "nul\x00 byte 12345 '' 's 'll",
]

# Column names that the operators use internally.
CLASHING_NAMES = """score document chunk tie key block origin length start part place ids n_tokens n_words label
    family team leader count weight epoch position sections section _rank rank floor cell segment vector"""


def make_prose(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mon",
        "el",
        "su",
        "ka",
        "vor",
        "ni",
        "de",
        "lum",
        "os",
        "pe",
        "gra",
        "in",
        "tho",
        "be",
    ]
    words = []
    for _ in range(num_words):
        word_id = int(vocab_size ** rng.random())
        word = "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
        words.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(words).rstrip()


def make_noisy_text(seed: int, num_words: int) -> str:
    """Generate low-quality text by uppercasing each word and appending symbols."""
    return "".join(
        f" {word.upper()}$$$" for word in make_prose(seed, num_words).split()
    )


def changed(text: str, probability: float, seed: int) -> str:
    """Replace each word with a random one, with the given probability."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.randrange(50)}" if rng.random() < probability else word
        for word in text.split()
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES.split()})


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a multi-partition DataFrame with extra, name-colliding columns that operators must ignore and preserve."""
    return with_clashing_columns(spark.createDataFrame(list(rows), schema).coalesce(3))
