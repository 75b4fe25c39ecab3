"""Licence scan: templates with optional and replaceable regions as word automata."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.frames import map_texts
from ludostat.llm.license_texts import PHRASES, TEMPLATES
from ludostat.llm.words import split_words

_FOUND = ("n_words long, found array<struct<label: string, is_phrase: boolean, "
          "start: long, end: long>>")


class Template:
    """An automaton over words that accepts a template's wording.

    State ``i`` leads to others by its next mandatory word (``literal``), by a
    word that fits a replaceable region (``free``), or by skipping an optional
    region or the rest of a replaceable one (``skip``).
    """

    def __init__(self, label: str, wording: str):
        self.label = label
        self.literal: list[dict[bytes, int]] = [{}]
        self.free: list[tuple[re.Pattern, str] | None] = [None]
        self.skip: list[list[int]] = [[]]
        opened = []
        for i, part in enumerate(re.split(r"<<(.*?)>>", wording)):
            if i % 2 == 0:
                for word in split_words(part):
                    before = self.literal[-1]
                    before[word] = self._add()
            elif part == "optional":
                opened.append(self._add(skipped=True))
            elif part == "end":
                self.skip[opened.pop()].append(self._add(skipped=True))
            else:
                self._add_region(*part.split(":", 2))
        self.final = len(self.literal) - 1
        self.reach = [self._reachable(s) for s in range(self.final + 1)]

    def _add(self, skipped: bool = False) -> int:
        new = len(self.literal)
        self.literal.append({})
        self.free.append(None)
        self.skip.append([])
        if skipped:
            self.skip[new - 1].append(new)
        return new

    def _add_region(self, name: str, span: str, pattern: str) -> None:
        least, most = map(int, span.split("-"))
        fits, ends = re.compile(pattern.encode()), []
        for taken in range(most):
            if taken >= least:
                ends.append(len(self.literal) - 1)
            self.free[-1] = (fits, name)
            self._add()
        for state in ends:
            self.skip[state].append(len(self.literal) - 1)

    def _reachable(self, state: int) -> list[int]:
        seen, todo = [], [state]
        while todo:
            if (s := todo.pop()) not in seen:
                seen.append(s)
                todo += self.skip[s]
        return seen

    def first_words(self) -> set[bytes]:
        """Words that can open the wording; a region there must list its words with ``|``."""
        return {w for s in self.reach[0] for w in
                (*self.literal[s], *(self.free[s][0].pattern.split(b"|") if self.free[s] else ()))}

    def match(self, words: list[bytes], start: int) -> tuple[int, str] | None:
        """The end of the longest accepted wording from ``start`` on, and its label."""
        threads, best = {s: () for s in self.reach[0]}, None
        for at in range(start, len(words) + 1):
            if self.final in threads:
                best = at, threads[self.final]
            if at == len(words):
                break
            word, moved = words[at], {}
            for state, taken in threads.items():
                if word in self.literal[state]:
                    for s in self.reach[self.literal[state][word]]:
                        moved.setdefault(s, taken)
                if self.free[state] and self.free[state][0].fullmatch(word):
                    for s in self.reach[state + 1]:
                        moved.setdefault(s, (*taken, (self.free[state][1], word.decode())))
            if not moved:
                break
            threads = moved
        return best and (best[0], self._named(best[1]))

    def _named(self, taken: tuple[tuple[str, str], ...]) -> str:
        parts: dict[str, list[str]] = {}
        for name, word in taken:
            parts.setdefault(name, []).append(word)
        return self.label.format_map(
            {k: ("." if v[0].isdigit() else "-").join(v) for k, v in parts.items()})


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words`` and every place of a phrase or template in the whole text.

    ``found`` lists label, whether it is only a naming phrase, first word and
    end (exclusive), by first word.  A template counts where all of its
    mandatory words stand in order with nothing between them but what its
    replaceable regions take; the longest reading wins.  Null and empty texts
    have no words and nothing found.
    """
    def prepare():
        known = [(True, Template(k, v)) for k, v in phrases.items()]
        known += [(False, Template(k, v)) for k, v in templates]
        by_word: dict[bytes, list] = {}
        for entry in known:
            for word in entry[1].first_words():
                by_word.setdefault(word, []).append(entry)

        def scan(text):
            words = split_words(text)
            places = []
            for at, word in enumerate(words):
                if word in by_word:
                    for is_phrase, template in by_word[word]:
                        if got := template.match(words, at):
                            places.append({"label": got[1], "is_phrase": is_phrase, "start": at,
                                           "end": got[0]})
            return len(words), places

        return lambda texts: list(zip(*map(scan, texts))) or [[], []]

    return map_texts(docs, prepare, _FOUND)


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: places of naming phrases, all labels, and a score.

    The score is 1 where a whole notice or licence text matched, 0.5 where a
    licence is only named, and 0 where neither occurs.
    """
    named = F.filter("found", lambda f: f.is_phrase)
    starts = F.transform(named, lambda f: f.start)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(
        F.transform(found, lambda f: f.label))), ",")
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.when(F.exists("found", lambda f: ~f.is_phrase), 1.0)
        .when(F.size("found") > 0, 0.5).otherwise(0.0).alias("score"))
