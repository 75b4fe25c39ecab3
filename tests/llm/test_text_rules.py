"""Licences, quality signals and line dedup against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

from ludostat.llm.license_texts import TEMPLATES
from ludostat.llm.licenses import Template, find_licenses, license_summary
from ludostat.llm.line_dedup import drop_repeated_lines, line_dedup_summary
from ludostat.llm.quality_rules import judge_quality, keep_good_documents
from ludostat.llm.weak_supervision import fit_votes
from ludostat.llm.words import split_words

PROSE = "The quiet river turns north past the old mill and its seven empty barns near town. "
ODD = [None, "", " \n\t\n", "é", "a " * 3000, PROSE, PROSE, "one two three four five\n" * 4]


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_licence_places_and_labels(make_docs):
    texts = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
             "under the GNU General Public License, version 3. MIT license", "CC BY-NC 4.0", *ODD]
    got = by_id(license_summary(make_docs(*texts)))
    assert (got[1].labels, got[1].base_labels, got[1].score) == ("apache,apache-2.0", "apache", 1.0)
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (1, 3, 3)
    assert (got[3].n_base, got[3].first_word, got[3].last_word, got[3].score) == (2, 2, 8, 0.5)
    assert got[4].labels == "cc-by"
    assert all(got[i].score == 0 and got[i].first_word is None for i in range(5, 13))
    assert got[9].n_words == 3000


def test_template_regions():
    template = Template("x-{v}", "copy <<optional>>or sell<<end>> by <<who:1-2:[a-z]+>> v <<v:1-2:[0-9]>>")
    accepts = lambda text: template.match(split_words(text), 0)
    assert accepts("Copy by me v 1.2") == (6, "x-1.2")
    assert accepts("copy or sell by the firm v 3") == (8, "x-3")
    assert accepts("copy or by me v 1") is None
    assert accepts("copy by a b c v 1") is None


def test_full_licence_text_with_other_holder(make_docs):
    from ludostat.llm.license_texts import TEMPLATES

    text = re.sub("<<work.*?>>", "this program and its files", TEMPLATES[0][1])
    text = re.sub("<<holder.*?>>", "any of the authors", text).replace("<<optional>>", "").replace("<<end>>", "")
    found = find_licenses(make_docs(text, text.replace("sublicense", "rent"))).collect()
    assert [[f.label for f in r.found] for r in found] == [["mit"], []]


def test_an_altered_liability_paragraph_is_no_bsd_licence(make_docs):
    wording = dict(TEMPLATES)["bsd-2-clause"]
    text = re.sub("<<mark.*?>>", "", re.sub("<<holder.*?>>", "the authors", wording))
    altered = text.replace("BE LIABLE FOR ANY", "BE FREED OF ANY")  # made up for the test
    got = [r.labels for r in license_summary(make_docs(text, altered)).orderBy("doc_id").collect()]
    assert got == ["bsd-2-clause", ""]


def test_quality_signals_match_brute_force(make_docs):
    texts = [*ODD, "a b c d e f a b c d e", "x#y $5 | <b>", PROSE * 3]
    got = by_id(judge_quality(make_docs(*texts)))
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = defaultdict(list)
        for k in range(len(words) - 4):
            runs[tuple(words[k:k + 5])].append(k)
        repeated = {j for at in runs.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert got[i].base_failed == failed and not (failed and got[i].kept)


def test_quality_drops_symbol_noise_and_keeps_prose(make_docs):
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(29)]
    noise = [t.replace(" ", "$$$ ") for t in prose[:6]]
    kept = {r.doc_id for r in keep_good_documents(make_docs(*prose, *noise)).collect()}
    assert kept == set(range(1, 30))
    assert keep_good_documents(make_docs()).count() == 0


def test_votes_recover_the_reliable_rule():
    patterns = [((1, 1, 0), 900), ((-1, -1, 0), 80), ((1, 1, -1), 20)]
    model = fit_votes(patterns, 3, 0.85)
    assert model.chance((1, 1, 0)) > 0.9 > 0.1 > model.chance((-1, -1, 0))


def test_line_dedup_matches_brute_force(make_docs):
    texts = ["Same long line\nown one here", "\tSAME LONG LINE \nSame long line\n\nshort", *ODD,
             "ÉTÉ ÉTÉ ÉTÉ", "été été été", "x\n" + PROSE]
    key = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(line_dedup_summary(make_docs(*texts)))
    for i, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        kept = [s for s in lines if len(key(s)) < 10 or len(holders[key(s)]) < 2 or min(holders[key(s)]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (
            len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert drop_repeated_lines(make_docs(None)).first().text is None
    assert line_dedup_summary(make_docs()).count() == 0
