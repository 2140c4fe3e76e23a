import random
import re
from collections import Counter

from mallpulse.llm.quality_rules import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def made_up(seed, n=300):
    """Made-up texts: plain prose, symbol-ridden and repetitive ones, blank and missing ones."""
    rng = random.Random(seed)
    texts = [None, "", " ", "\n\n", "a\n a\na b\x1cc", "a b c a b c a b", "x x x x x", "\U0001f600 #   é\r\né", "a b\na b\n \na b"]
    for i in range(n):
        words = [f"w{rng.randrange(50 if i % 9 == 0 else 5000)}" for _ in range(rng.choice([20, 80, 300]))]
        if i % 20 == 1:
            words = [w + "###" for w in words]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t"]) for w in words))
    return texts


def test_counts_match_a_plain_count_and_symbol_texts_are_dropped(rows):
    texts = made_up(1)
    got = {r.doc_id: r for r in quality_rules(rows(texts, lang=[None if i % 7 == 0 else "en" for i in range(len(texts))],
                                                   source=["a" if i % 3 else None for i in range(len(texts))],
                                                   n_words=["x"] * len(texts))).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(t), t
        assert not (r.base_failed and r.kept)
    sound = [i for i in got if not got[i].base_failed and (i - 9) % 9]
    assert all(got[i].kept == ("###" not in texts[i]) for i in sound)


def test_empty_table(rows):
    assert quality_rules(rows([], lang=[], source=[])).collect() == []


def test_limits_do_not_jump_with_the_size_of_a_group(rows):
    def limits(n):
        rng = random.Random(3)
        texts = [" ".join(f"w{rng.randrange(5000)}" + "#" * (k % 10 == 0) for k in range(100)) for _ in range(n)]
        plain = [" ".join(f"w{rng.randrange(5000)}" for _ in range(100)) for _ in range(400)]
        docs = rows(texts + plain, lang=["en"] * (n + 400), source=["tagged"] * n + ["plain"] * 400)
        found = quality_rules(docs).where(f"doc_id < {n}")
        return {r.symbol_share_limit for r in found.select("symbol_share_limit").distinct().collect()}
    (few,), (fewer,), (more,) = limits(20), limits(199), limits(201)
    assert few < fewer and abs(more - fewer) < 0.001
