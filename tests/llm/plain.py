"""Plain-Python versions of what the text operators compute, and made-up texts to try them on.

The credentials, card and phone numbers below are invented for these tests.
"""

import random
import re
from hashlib import sha256

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(spans, kinds):
    text = ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(spans))
    return sha256(text.encode()).hexdigest()


def secret_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text or "") if len(m[0]) >= 16]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text or "") if len(m[0]) >= 32]


def luhn(digits):
    total = 0
    for k, digit in enumerate(map(int, reversed(digits))):
        total += digit if k % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def personal_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for k, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (k == 3 or luhn(digits)):
                found.append((m.start(), k, m.end()))
    return found


def license_places(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    places = sorted(
        (k, label)
        for phrase, label in phrases.items()
        for k in range(len(words))
        if words[k : k + len(phrase.split())] == phrase.split()
    )
    return len(words), places


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
    )


PARTS = (
    "password secret Token api_key apikey token= = : ' \" AKIA ABCD12345678 0a1b2c3d4e5f6789 deadbeef abcdefgh "
    "user@mail.example.com a@b a@b.c .. @ _x@y.zz 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 4111111111111111 4111-1111 1111 "
    "+1 (555) 010-9999 +44.20.7946.0958 + ( ) 12 34 5 - MIT License, Apache license GNU General Public CC BY by-nc 4.0 "
    "licensed under the ### | < é 漢字 İ 😀 the of and"
).split(" ")


def made_up_texts(count, seed=7):
    """Random strings of telling parts, and the odd cases every operator must bear."""
    draw = random.Random(seed)
    texts = [None, "", " ", "\n\n", "a", "é", "\x00", "one\x1ctwo\xa0three", "word " * 4000, "x" * 20000]
    for _ in range(count):
        between = draw.choice([" ", "", "\n", " "])
        texts.append(between.join(draw.choice(PARTS) for _ in range(draw.randint(1, 25))))
    return texts + texts[-5:]
