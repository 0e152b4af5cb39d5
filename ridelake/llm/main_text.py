"""The main text of web pages, told apart from menus, adverts and the like block by block.

A page is taken as a flat list of text blocks. A decision tree, learned from a small
labelled table, keeps or drops each by its words, the share of them in links, the same figures for
its neighbours, and whether the markup names its part of the page.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no text, then tags (with quoted attributes, where quotes are closed) and declarations.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|template|noscript|textarea|svg|iframe|select|button)\b(?:"[^"]*"|'[^']*'|[^>"'])*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
_PARTS = frozenset("article aside body div dl fieldset figure footer form header main menu nav ol section table td ul".split())
_SIDE_TAGS = frozenset("aside footer form menu nav".split())
# Words in an element's class or id that name parts beside the main text.
_SIDE_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])
    (?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])""", re.I | re.X)

# Blocks of six made-up pages in page order: the part of the page by its markup (side, main or -), words, words in links, and whether the block is main text.
LABELLED_BLOCKS = """
news  side 1 1 no   news  side 2 2 no   news  side 1 1 no   news  side 9 0 no   news  main 7 0 yes  news  main 60 2 yes news  main 1 0 yes  news  main 85 0 yes news  main 12 0 yes news  side 14 3 no
blog  side 1 1 no   blog  side 24 0 no  blog  main 3 0 yes  blog  main 2 0 yes  blog  main 41 4 yes blog  main 5 0 yes  blog  main 6 6 no   blog  main 5 5 no   blog  side 38 0 no  blog  side 17 1 no
plain - 1 1 no      plain - 2 2 no      plain - 1 1 no      plain - 3 0 yes     plain - 16 0 yes    plain - 4 0 yes     plain - 70 5 yes    plain - 33 0 yes    plain - 3 3 no      plain - 5 2 no
forum - 2 2 no      forum - 3 3 no      forum - 4 1 no      forum - 2 2 no      forum - 8 0 yes     forum - 55 0 yes    forum - 29 1 yes    forum side 46 0 no  forum side 21 0 no  forum - 4 4 no
shop  - 1 1 no      shop  - 1 1 no      shop  - 3 0 no      shop  - 2 2 no      shop  - 2 2 no      shop  - 4 0 no      shop  - 1 1 no      shop  - 36 0 yes    shop  - 52 3 yes    shop  - 6 5 no
note  main 1 0 yes  note  main 2 0 yes  note  main 3 1 yes  note  side 3 0 no   note  side 52 0 no  note  main 4 0 yes  note  main 90 0 yes note  main 11 0 yes note  side 2 2 no   note  side 7 0 no
"""
_PLACES = {"side": -1, "-": 0, "main": 1}


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """``(text, words, words in links, place)`` of each block that has text; ``place`` is -1 beside the main text, 1 inside an article, else 0.

    Blocks end at every tag that isn't inline. Character references are decoded, and runs of white space are one space.
    """
    blocks, open_parts, place, linked = [], [], 0, False
    pieces, at = [], 0

    def finish() -> None:
        words = [(html.unescape(text).split(), link) for text, link in _merged(pieces)]
        if any(w for w, _ in words):
            text = " ".join(html.unescape("".join(text for text, _ in pieces)).split())
            blocks.append((text, text.count(" ") + 1, sum(len(w) for w, link in words if link), place))
        pieces.clear()

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append((page[at:tag.start()], linked))
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if name == "a":
            linked = not closing
        elif name == "br":
            pieces.append((" ", linked))
        if not name or name in _INLINE:
            continue
        finish()
        if name not in _PARTS:
            continue
        if closing:
            depth = next((k for k in range(len(open_parts) - 1, -1, -1) if open_parts[k][0] == name), None)
            if depth is not None:
                place = open_parts[depth][1]
                del open_parts[depth:]
        elif not tag[4].endswith("/"):
            open_parts.append((name, place))
            if name in _SIDE_TAGS or name == "header" and place == 0 or name != "body" and _SIDE_NAMES.search(tag[4]):
                place = -1
            elif name in ("article", "main") and place == 0:
                place = 1
    pieces.append((page[at:], linked))
    finish()
    return blocks


def _merged(pieces: Sequence[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """Neighbouring pieces on the same side of a link's edge as one."""
    merged: list[tuple[str, bool]] = []
    for text, link in pieces:
        if merged and merged[-1][1] == link:
            merged[-1] = (merged[-1][0] + text, link)
        else:
            merged.append((text, link))
    return merged


def block_features(words: np.ndarray, linked: np.ndarray, place: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Place, words and link density of each block, then words and link density of the one before and after it on its page."""
    own = np.column_stack((words, linked / np.maximum(words, 1))).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = page[1:] == page[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.column_stack((place, own, before, after))


class DecisionTree:
    """A binary tree of thresholds, grown until each leaf has one label or no split helps."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.share = labels.mean()
        self.split = None
        best = 2 * self.share * (1 - self.share) * len(labels) - 1e-9
        for column in range(features.shape[1]):
            values = np.unique(features[:, column])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = features[:, column] <= threshold
                mixed = sum(2 * side.mean() * (1 - side.mean()) * len(side) for side in (labels[left], labels[~left]))
                if mixed < best:
                    best, self.split = mixed, (column, threshold)
        if self.split:
            left = features[:, self.split[0]] <= self.split[1]
            self.sides = DecisionTree(features[left], labels[left]), DecisionTree(features[~left], labels[~left])

    def predict(self, features: np.ndarray) -> np.ndarray:
        if not self.split:
            return np.full(len(features), self.share > 0.5)
        left, found = features[:, self.split[0]] <= self.split[1], np.zeros(len(features), bool)
        found[left], found[~left] = self.sides[0].predict(features[left]), self.sides[1].predict(features[~left])
        return found


@functools.cache
def block_classifier(table: str = LABELLED_BLOCKS) -> DecisionTree:
    rows = np.array(table.split()).reshape(-1, 5)
    place = np.array([_PLACES[p] for p in rows[:, 1]])
    return DecisionTree(block_features(rows[:, 2].astype(int), rows[:, 3].astype(int), place, rows[:, 0]), rows[:, 4] == "yes")


def main_texts(pages: pd.Series) -> pd.Series:
    """The main text of each page, its blocks joined by an empty line."""
    blocks = [(page, *block) for page, source in enumerate(pages) for block in text_blocks(source)]
    found = [[] for _ in range(len(pages))]
    if blocks:
        page, texts, words, linked, place = zip(*blocks)
        keep = block_classifier().predict(block_features(np.array(words), np.array(linked), np.array(place), np.array(page)))
        for at in np.flatnonzero(keep):
            found[page[at]].append(texts[at])
    return pd.Series(["\n\n".join(parts) for parts in found], dtype=object)


def with_main_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length; columns of these names are replaced.

    A null or empty page, or one without main text, has an empty text. Each row is taken by itself, so repeated pages give repeated texts.
    """
    text = F.pandas_udf(main_texts, "string")(F.coalesce(F.col(page), F.lit("")))
    others = [F.col(f"`{c}`") for c in df.columns if c not in ("text", "n_chars")]
    return df.select(*others, text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
