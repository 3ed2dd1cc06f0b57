"""Shared lines, fill-in-the-middle texts and phrases against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tickwise.llm import fill_middle, line_dedup, phrases

LONG = "the same notice stands in many documents here"
#: Made-up texts with shared lines, marks, odd white space and repeated words.
TEXTS = [
    None, "", "\n", " \n\n", "one line", f"{LONG}\nown", f"a\n \t{LONG.upper()}\x0b\r\n{LONG}", f"{LONG}", f"x\n{LONG} \nÉ é\n", f"{LONG}\n{LONG}\n",
    "é" * 39, "é" * 40, *["é" * 40 + "\n"] * 4, "a<S>b\nc", "<", "P>\n<P\n>", "der " * 3000 + "der. Der der", "a b\tc,a b c!A  B C;a b c\na b\r\na b c d e f", "word" * 5000,
]
ROWS = [(i, t, ("de", None, "en")[i % 3]) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, line int, shard string, n int, chunk string"  # the last four only clash by name


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "y", 2, "z") for r in ROWS], SCHEMA)


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("shard_lines, hot_share", [(500_000, 1 / 5_000), (2, 1.0)])  # in the common table, and in many shards
def test_shared_lines_stay_in_the_last_document(docs, monkeypatch, shard_lines, hot_share):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)
    holders = defaultdict(set)

    def key(line):
        return lowered(line.strip(" \t\n\v\f\r"))

    for i, text, _ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = []
    for i, text, _ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sorted(map(tuple, line_dedup.drop_shared_lines(docs).collect())) == want
    assert sum(r[2] for r in want) == 9
    # Rows without an id stay; a repeated row counts once more.
    odd = docs.selectExpr("if(doc_id = 5, null, doc_id) as doc_id", "text").unionByName(docs.where("doc_id = 7").select("doc_id", "text"))
    got = {r["doc_id"]: r["n_dropped"] for r in line_dedup.drop_shared_lines(odd).collect()}
    assert (got[None], got[7], got[9]) == (0, 1, 0)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_middles_are_moved_and_put_back(docs):
    odd = docs.selectExpr("if(doc_id = 9, null, doc_id) as doc_id", "text", "n")
    got = fill_middle.restore_text(fill_middle.fill_in_middle(odd)).collect()
    assert len(got) == len(TEXTS) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = TEXTS[9 if r["doc_id"] is None else r["doc_id"]] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        want = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text):
            form = "spm" if h[3] % 100 < 50 else "psm"
            want = (form, len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(r)[1:] == (len(lines), *want, text)
    marks = ("<|début|>", "<|fin|>", "<|mi|>")  # of different lengths
    other = fill_middle.restore_text(fill_middle.fill_in_middle(docs, seed=1, percent=60, marks=marks), marks).collect()
    assert {r["doc_id"]: r["text"] for r in other} == {i: t or "" for i, t in enumerate(TEXTS)} and len({r["form"] for r in other}) == 3
    assert fill_middle.restore_text(fill_middle.fill_in_middle(docs.limit(0))).count() == 0


def plain_collocations(rows, max_words, least, percent, top):
    found, total, out = Counter(), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words, lang = re.findall(r"[^\x20\x09]+", piece), lang or "und"
            total[lang] += len(words)
            found.update((lang, tuple(words[i:i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    candidates = {k: a for k, a in found.items() if a >= least and len(k[1]) > 1}
    covered = {
        (lang, p[i:i + k]) for (lang, p), a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
        if 100 * a >= percent * found[lang, p[i:i + k]]
    }
    for lang in total:
        scored = []
        for (of, p), a in candidates.items():
            if of == lang and (of, p) not in covered:
                s, _, left, rest = min((1000 * a * total[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k, found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), left, rest))
        out += [(lang, i, p.decode(), -a, left, rest, total[lang], -s) for i, (s, a, p, left, rest) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk, bits, percent", [(16, 1 << 26, 100), (2, 64, 100), (1, 1 << 12, 60)])  # a full filter lets all through
def test_phrases_equal_plain_counts(spark, docs, monkeypatch, chunk, bits, percent):
    monkeypatch.setattr(phrases, "WORDS_IN_CHUNK", chunk)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    random.seed(12)
    rows = ROWS + [(i, " ".join(random.choices(["new york", "a", "b", "ß", "is, it"], [1, 4, 4, 2, 1], k=300)), random.choice(["en", "fr"])) for i in range(60)]
    table = spark.createDataFrame([(*r, 1, "y", 2, "z") for r in rows], SCHEMA)
    got = phrases.collocations(table, min_count=20, covered_percent=percent, top=50).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 5, 20, percent, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 3 * 10**12 + 1, 10**13 + 7, 3 * 10**12 + 5, 9 * 10**14 + 11
    row = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long").select(phrases.score("a", "l", "r", "n")).first()
    assert row[0] == 1000 * a * n // (l * r)
