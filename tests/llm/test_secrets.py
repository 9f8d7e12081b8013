"""Linked credentials against a comparison of all spans, in texts of made-up credentials."""

import random
import time

from lathe.llm import secret_scan


def linked_by_brute_force(text, strong, scope=200):
    """Weak parts that complete a credential, each compared with every other span."""
    matches = {kind: [(*m.span(), kind) for m in pattern.finditer(text)] for kind, pattern in secret_scan.WEAK.items()}
    near = lambda a, others: any(s <= a[1] + scope and e >= a[0] - scope for s, e, _ in others)
    identifiers, access = matches["identifier"], [s for s in strong if s[2] == "access"]
    apart = lambda a: all(e <= a[0] or s >= a[1] for s, e, _ in strong + identifiers)
    words = [w for w in matches["credential"] if any(c.isdigit() for c in text[w[0] : w[1]]) and apart(w)]
    secrets = [s for s in strong if s[2] != "access"] + words
    known = [i for i in identifiers if near(i, secrets)]
    complete = known + [a for a in access if near(a, secrets)]
    return known + [w for w in words if near(w, identifiers + access)] + [e for e in matches["endpoint"] if near(e, complete)]


def pieces(draw):
    letters = "abcXYZ0189"
    word = "".join(draw.choices(letters, k=draw.randrange(15, 60)))
    return draw.choice([f"user={word[:6]}", f"password: {word}", "AKIA" + "Q7" * 9, word, "0a" * 17, f"https://host{word[:3]}.example/x", "plain words here " * draw.randrange(9)])


def test_links_equal_a_comparison_of_all_spans():
    draw = random.Random(8)
    for _ in range(200):
        text = " ".join(pieces(draw) for _ in range(draw.randrange(12)))
        strong = secret_scan.strong_spans(text)
        assert sorted(secret_scan.linked_spans(text, strong)) == sorted(linked_by_brute_force(text, strong))


def test_a_digit_may_come_late_in_a_credential():
    key = "abcdefgh" * 9 + "7"
    assert (10, 10 + len(key), "credential") in secret_scan.find_secrets(f"user=anna {key}")


def test_a_text_full_of_credentials_takes_linear_time():
    draw = random.Random(9)
    text = " ".join(pieces(draw) for _ in range(30_000))
    started = time.process_time()
    assert len(text) > 1_000_000 and len(secret_scan.find_secrets(text)) > 10_000
    assert time.process_time() - started < 10
