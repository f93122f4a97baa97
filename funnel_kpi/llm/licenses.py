"""License notices in texts, matched by templates with optional and replaceable wording."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame

from funnel_kpi.llm.text import map_texts, terms_of

# Phrases that name a license by themselves, and their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices by label. ``[...]`` may be missing; ``{n}`` stands for up to n words of any wording
# (names, years, versions); everything else must stand word for word.
LICENSE_TEMPLATES = {
    "apache-notice": [
        "licensed under the apache license [version {3}]",
        "licensed under the apache license version 2 0 [the license] you may not use this file "
        "except in compliance with the license",
    ],
    "gpl-notice": [
        "licensed under the [terms of the] gnu [lesser|affero] general public license [version {2}]",
        "you can redistribute it and or modify it under the terms of the gnu [lesser] general "
        "public license as published by the free software foundation",
    ],
    "mit-notice": [
        "[released|licensed|distributed] under the [terms of the] mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files [the software] to deal in the software "
        "without restriction",
    ],
    "bsd-notice": [
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        "licensed under the [{2}] bsd license",
    ],
    "isc-notice": [
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted provided that the above copyright notice",
    ],
    "mpl-notice": [
        "subject to the terms of the mozilla public license [v {2}]",
        "licensed under the mozilla public license [version {2}]",
    ],
    "cc-notice": [
        "licensed under [a] [the] cc by [nc] [sa] [nd] [{2}]",
        "licensed under [a] [the] creative commons {6} license",
    ],
}


def compile_template(template: str) -> list[dict]:
    """A token automaton: per state, the words that lead on, free words left, and skips.

    State i has ``next`` (word -> state), ``any`` (state reached by any word, or None) and
    ``skip`` (states reachable without a word). The last state accepts.
    """
    states: list[dict] = [{"next": {}, "any": None, "skip": []}]

    def add() -> int:
        states.append({"next": {}, "any": None, "skip": []})
        return len(states) - 1

    def chain(words: str, start: int) -> int:
        for word in words.split():
            free = re.fullmatch(r"\{(\d+)\}", word)
            if free:
                steps = [start]
                for _ in range(int(free[1])):
                    here = add()
                    states[steps[-1]]["any"] = here
                    steps.append(here)
                end = add()
                for here in steps:
                    states[here]["skip"].append(end)
            else:
                end = add()
                states[start]["next"][word] = end
            start = end
        return start

    at = 0
    for optional, fixed in re.findall(r"\[([^\]]*)\]|([^\[\]]+)", template):
        if fixed:
            at = chain(fixed, at)
            continue
        ends = [chain(choice, at) for choice in optional.split("|")]
        join = add()
        for end in [at, *ends]:
            states[end]["skip"].append(join)
        at = join
    return states


class TemplateMatcher:
    """Runs all automata of a template set over a text's words."""

    def __init__(self, templates: dict[str, list[str]]):
        self.automata = []
        self.starts: dict[bytes, list[int]] = defaultdict(list)
        for label, texts in templates.items():
            for text in texts:
                states = compile_template(text)
                mandatory = len(re.sub(r"\[[^\]]*\]|\{\d+\}", "", text).split())
                k = len(self.automata)
                self.automata.append((label, states, mandatory))
                for state in self._closure(states, {0}):
                    for word in states[state]["next"]:
                        self.starts[word.encode()].append(k)

    @staticmethod
    def _closure(states: list[dict], active: set[int]) -> set[int]:
        todo = list(active)
        while todo:
            for state in states[todo.pop()]["skip"]:
                if state not in active:
                    active.add(state)
                    todo.append(state)
        return active

    def longest(self, k: int, words: list[bytes], start: int) -> tuple[int, int]:
        """``(end, read)``: end of the longest accepted wording from ``start`` (0: none) and
        the number of words read before the automaton stopped."""
        _, states, _ = self.automata[k]
        active, end, i = self._closure(states, {0}), 0, start
        last = len(states) - 1
        while active and i < len(words):
            word = words[i].decode(errors="replace")
            moved = set()
            for state in active:
                step = states[state]
                moved.update(x for x in (step["next"].get(word), step["any"]) if x is not None)
            active = self._closure(states, moved)
            i += bool(active)
            if last in active:
                end = i
        return end, i - start

    def match(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], float]:
        """Accepted notices ``(label, first word, end)`` and the best share of a template's
        mandatory words met in place: 1 for an accepted text, 0 if nothing begins."""
        found, best = [], 0.0
        ends: dict[str, int] = {}  # a notice within one of the same label is part of it
        if not self.starts.keys().isdisjoint(words):
            for i, word in enumerate(words):
                for k in self.starts.get(word, ()):
                    label, _, mandatory = self.automata[k]
                    end, read = self.longest(k, words, i)
                    if end and i < ends.get(label, 0):
                        continue
                    if end:
                        found.append((label, i, end))
                        ends[label] = end
                        best = 1.0
                    elif read > 2:
                        best = max(best, min(0.95, read / mandatory))
        return found, best


def _phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[str, int]]:
    """Labels and word positions of every phrase, found in the joined text."""
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        needle = b" " + phrase + b" "
        at, number, counted = joined.find(needle), 0, 0
        while at >= 0:
            number += joined.count(b" ", counted, at)
            counted = at
            places.append((label, number))
            at = joined.find(needle, at + 1)
    return places


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    templates: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Append what license wording every whole text holds, as the struct ``license``.

    Fields: ``n_words``; ``phrases``, the ``(label, start)`` places of fixed phrases;
    ``notices``, the ``(label, start, end)`` places of accepted templates; ``score``, 1 when a
    template is accepted, else the best share of a template's mandatory words met in place.
    Word positions start at 0; ``end`` is exclusive. Missing and empty texts give 0 words,
    no places and score 0; every row is kept.
    """
    fixed = {p.encode(): label for p, label in (phrases or LICENSE_PHRASES).items()}
    matcher = TemplateMatcher(templates or LICENSE_TEMPLATES)

    def scan(texts: list[bytes | None]) -> list[dict]:
        out = []
        for text in texts:
            words = terms_of(text)
            found, score = matcher.match(words)
            out.append(
                {
                    "n_words": len(words),
                    "phrases": [
                        {"label": label, "start": at} for label, at in _phrase_places(words, fixed)
                    ],
                    "notices": [{"label": x, "start": a, "end": b} for x, a, b in found],
                    "score": score,
                }
            )
        return out

    return map_texts(
        docs,
        text_col,
        "license struct<n_words: long, phrases: array<struct<label: string, start: long>>, "
        "notices: array<struct<label: string, start: long, end: long>>, score: double>",
        {"license": scan},
    )
