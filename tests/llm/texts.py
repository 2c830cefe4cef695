WORDS = "river stone green lamp quiet over under north paper glass moon table seven wind salt".split()


def prose(seed: int, n: int) -> str:
    """Made-up words that differ between seeds."""
    return " ".join(WORDS[(seed * 31 + i * i * 7 + i * seed) % len(WORDS)] + str((seed * i) % 97) for i in range(n))
