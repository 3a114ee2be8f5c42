"""Small invented documents for the tests, with odd rows among them."""

from __future__ import annotations

import random

# Made up for the tests; none of these is a real credential.
KEY = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, score double"


def documents() -> list[tuple]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgilmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randrange(8, 90))) for _ in range(60)]
    base = texts[0].split() + texts[1].split()
    texts += [" ".join(base), " ".join(base), " ".join(base[:-1] + ["changed"]), " ".join(base[: len(base) // 2])]
    texts += [None, "", " ", "\n\n", "one", "two words", "Two  Words", "ein'S d'un l'été 12 3½ ''s 'll \t\n x", "ÉÉÉ éΣσς İi   ok"]
    texts += [f'the password = "{KEY}" here', f"é secret: short {KEY}", "AKIA" + "A1B2C3D4E5F6", "token=abc token: abcdefgh"]
    texts += ["Released under the MIT License.", "Apache License, Version 2.0 and CC BY-NC cc by nc", "SPDX-License-Identifier: GPL-3.0"]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return [(i * 3, t, "en" if i % 3 else None, f"s{i % 5}", len(t) if t else None, "x", None) for i, t in enumerate(texts)]


def vectors() -> list[tuple]:
    rng = random.Random(8)
    rows: list[tuple] = [(i, [rng.gauss(0, 1) for _ in range(16)], i) for i in range(0, 300)]
    rows += [(300 + i, [x + rng.gauss(0, 0.02) for x in rows[7][1]], 0) for i in range(60)]
    rows += [(400 + i, list(rows[9][1]), 0) for i in range(5)]
    return rows + [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 0), (503, [None] * 16, 0), (504, [float("inf")] * 16, 0), (550, [], 0)]
