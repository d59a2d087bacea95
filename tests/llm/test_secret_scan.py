"""Secrets against the plain patterns.  All keys and tokens are random or made up for the tests."""

import random
import re
import string
import time

from seriescast.llm import secret_scan
from seriescast.llm.secret_scan import find_secrets

NAME = r"(?ai:(password|passwd|secret|token|api_?key))"


def plain_secrets(text):
    found = [(m.start(), m.end(), "assign") for m in re.finditer(
        NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m.group(2)) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def test_random_texts_match_the_plain_patterns():
    rng = random.Random(4)
    parts = ["password", "Secret", "api_key", "apikey", "token", "tokeN", "=", ":", " ", '"', "'", "AKIA", "é", "\n", "a1b2c3d4",
             "0123456789abcdef", "ABCDEFGH", "-", ".", "ſ", "K"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        found = find_secrets(text)
        assert [s for s in found if s[2] != "novel"] == plain_secrets(text)
        novel = [s for s in found if s[2] == "novel"]
        others = sorted((a, b) for a, b, _ in found)
        assert all(b <= c for a, b, _ in novel for c, d in others if c > a)


def test_one_string_after_several_names_is_one_secret():
    secret = "q8ZrT5xW2mK9vB4nL7pD3sF6"
    text = f"the client_secret_token_{secret} is private"
    assert [(text[a:b].strip("_"), kind) for a, b, kind in find_secrets(text)] == [(secret, "novel")]


def test_time_grows_with_the_text():
    rng = random.Random(9)
    line = lambda: "token " + "".join(rng.choices(string.ascii_letters + string.digits, k=24)) + " secret=" + "a1" * 8 + "\n"
    text = "".join(line() for _ in range(4000))
    secret_scan.find_secrets(text[:1000])
    times = []
    for part in (text[:len(text) // 4], text):
        start = time.process_time()
        secret_scan.find_secrets(part)
        times.append(time.process_time() - start)
    assert times[1] < 8 * times[0] + 0.2
