"""Made-up documents for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))
