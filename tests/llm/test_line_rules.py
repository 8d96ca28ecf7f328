"""Quality rules from shared lines against plain Python, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from venuegrid.llm.line_rules import line_verdicts, without_frequent_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, page string, Lost int, lines int"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute(docs: list[tuple], min_docs: int, share: float) -> dict:
    holders, hosts = defaultdict(set), defaultdict(set)
    for _, text, host in docs:
        hosts[host].add(text or "")
        for line in (text or "").split("\n"):
            holders[host, key(line)].add(text or "")
    out = {}
    for doc, text, host in docs:
        lines = (text or "").split("\n")
        common = lambda line: key(line) and len(holders[host, key(line)]) >= max(min_docs, share * len(hosts[host]))
        left = [line for line in lines if not common(line)]
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        n, stay = len(words), len(WORD.findall("\n".join(left)))
        failed = n < 50 or 2 * len(repeated) > n
        with_words = [line for line in lines if WORD.search(line)]
        out[doc] = (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(with_words) - len(set(with_words)),
                    len(repeated), failed, not failed and stay >= 50 and 2 * stay >= n, n - stay, "\n".join(left))
    return out


def test_line_verdicts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé漢#|", k=rng.randint(1, 6))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    menus = [prose(n) for n in (4, 30, 90)]
    docs = []
    for i in range(400):
        lines = [prose(rng.choice([5, 40, 80])) for _ in range(rng.randint(1, 4))]
        lines += [rng.choice([" %s ", "%s\t", "%s"]) % menu.upper() for menu in menus if rng.random() < 0.2]
        rng.shuffle(lines)
        docs.append((i, "\n".join(lines), rng.choice(["hot", "hot", "hot", "b", "", None])))
    docs += [(1000 + i, docs[0][1], docs[0][2]) for i in range(50)]  # copies don't make lines frequent
    docs += [(2000, None, "b"), (2001, "", None), (2002, "\n \n", "b"), (2003, "a b c " * 9000, "b"), (2004, prose(30000), "hot"), (2005, "\n".join([menus[2]] * 3), "hot")]
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], SCHEMA).repartition(5)
    want = brute(docs, 10, 0.05)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in line_verdicts(table, min_share=0.05).collect()}
    assert got == {doc: w[:-1] for doc, w in want.items()}
    assert any(w[7] and w[6] for w in want.values()) and any(w[7] and not w[5] and not w[6] for w in want.values())
    cleaned = without_frequent_lines(table, min_share=0.05)
    assert cleaned.columns == table.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {doc: w[-1] for doc, w in want.items() if w[6]}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_verdicts(empty).count() == 0 and without_frequent_lines(empty).count() == 0
