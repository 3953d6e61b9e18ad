"""Find the licence of every file: from its own text, or from the licence file of the nearest folder above."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import stored
from trendlake.llm.license_texts import RESERVED, licence_texts

UNKNOWN = "unknown"  # the licence of a licence file that no known text fits
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.].*)?$"
TERM = re.compile(r"\w+(?:\.\d+)?")
VERSION = re.compile(r"v?(\d(?:\.\d)?)")
LIST_NUMBER = re.compile(r"^\W*\d+[.)]\s")
COPYRIGHT_LINE = re.compile(r"^\W*(copyright|\(c\)|©)", re.IGNORECASE)
# Words that tell licences of one family apart, with their abbreviations.
ABBREVIATED = {"sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives", "noderivs": "noderivatives"}
TELLING = {"lesser", "library", "affero", "endorse", "advertising", *ABBREVIATED.values()}


def terms_of(line: str) -> list[str]:
    """The lower-case words and version numbers of a line; 'v2', '2' and '2.0' are one version."""
    terms = []
    for term in TERM.findall(LIST_NUMBER.sub("", line).lower()):
        version = VERSION.fullmatch(term)
        terms.append(version[1].removesuffix(".0") if version else ABBREVIATED.get(term, term))
    return terms


def telling(terms) -> frozenset[str]:
    """The versions and telling words among some terms."""
    return frozenset(t for t in terms if t in TELLING or VERSION.fullmatch(t))


def passages(text: str | None) -> Iterator[list[str]]:
    """The terms of each line, of each block of lines and of the whole text.

    Blocks end at empty lines, so a header in comment marks is one block. Blocks
    and whole texts are taken without the lines that name the copyright holder.
    """
    whole, block, blocks, lines = [], [], 0, 0
    for line in [*(text or "").split("\n"), ""]:
        if line.strip():
            terms = terms_of(line)
            yield terms
            if not COPYRIGHT_LINE.match(line):
                block += terms
                lines += 1
        elif block:
            if lines > 1:
                yield block
            whole += block
            block, blocks, lines = [], blocks + 1, 0
    if blocks > 1:
        yield whole


class LicenceMatcher:
    """TF-IDF cosines of passages to licence texts, held as sparse vectors."""

    def __init__(self, templates: dict[str, list[str]], lines: int, lines_with: dict[str, int], least: float):
        self.rarity = {t: log((1 + lines) / (1 + lines_with.get(t, 0))) + 1 for texts in templates.values() for x in texts for t in terms_of(x)}
        self.other = log(1 + lines) + 1  # a word of no licence text is taken to be as rare as can be
        self.least, self.with_key = least, {}
        for name, texts in sorted(templates.items()):
            for text in texts:
                weights = {t: n * self.rarity[t] for t, n in Counter(terms_of(text)).items()}
                square = sum(w * w for w in weights.values())
                notice = (name, weights, sqrt(square), telling(weights))
                # A passage without any of these heaviest words can't reach the least cosine.
                left = square
                for term in sorted(weights, key=lambda t: (-weights[t], t)):
                    self.with_key.setdefault(term, []).append(notice)
                    left -= weights[term] ** 2
                    if left < least * least * square * (1 - 1e-9):
                        break

    def best(self, text: str | None) -> tuple[str | None, float | None]:
        """The licence text nearest to any passage of a whole text, and its cosine; nulls if none is near."""
        found = (False, 0.0, None)
        for terms in passages(text):
            keys = self.with_key.keys() & set(terms)
            if not keys:
                continue
            told = telling(terms)
            notices = {id(n): n for key in keys for n in self.with_key[key] if n[3] == told}
            if not notices:
                continue
            weights = {t: n * self.rarity.get(t, self.other) for t, n in Counter(terms).items()}
            length = sqrt(sum(w * w for w in weights.values()))
            for name, notice, norm, _ in sorted(notices.values(), key=lambda n: n[0]):
                cosine = min(1.0, sum(w * weights.get(t, 0.0) for t, w in notice.items()) / (norm * length))
                # A named licence counts for more than the remark that rights are reserved.
                if cosine >= self.least and (name != RESERVED, cosine) > found[:2]:
                    found = (name != RESERVED, cosine, name)
        return found[2], found[1] or None


def scan_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Add ``licence``, ``similarity`` and ``licence_from`` to files with ``path`` and ``text``.

    Each line, block of lines and whole text is compared with the notices,
    headers and texts of known licences. A TF-IDF cosine of at least ``least``
    states the file's licence, if versions and words such as 'Lesser' or
    'ShareAlike' are the same too; the nearest text wins, then the first by name.
    A file without one takes the licence of the nearest folder at or above its own
    that has a licence file (of several, the first by path with a known licence); ``licence_from`` is that file's path, or the
    file's own. If no known text fits that folder's licence files, the licence is ``UNKNOWN``, as one from further up
    doesn't hold there. Other files, null texts and null paths outside any such folder
    get nulls.
    """
    templates = templates or licence_texts()
    wanted = {t for texts in templates.values() for x in texts for t in terms_of(x)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            for text in rows.text:
                for line in (text or "").split("\n"):
                    seen[""] += 1
                    seen.update(wanted.intersection(terms_of(line)))
        if seen:
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})

    # One row for each word of the licence texts.
    counts = {r.term: r.n for r in files.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    matcher = LicenceMatcher(templates, counts.pop("", 0), counts, least)

    @F.pandas_udf("struct<licence: string, similarity: double>")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.best(t) for t in texts], columns=["licence", "similarity"])

    others = [c for c in files.columns if c.lower() not in ("licence", "similarity", "licence_from", "text")]
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    own = stored(files.select(*others, match("text").alias("_own")).withColumn("_folder", folder), "notices")

    file = F.struct(F.col("_own.licence").isNull().alias("unknown"), "path", F.coalesce("_own.licence", F.lit(UNKNOWN)).alias("licence"))
    stated = (own.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
              .groupBy(F.col("_folder").alias("above")).agg(F.min(file).alias("file")))
    # Folders, not files, look upwards, each through as many parents as it has.
    parts = F.split("_folder", "/")
    parents = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    inherited = (own.select("_folder").filter("_folder is not null").distinct().select("_folder", F.posexplode(F.array_distinct(parents)).alias("depth", "above"))
                 .join(stated, "above").groupBy("_folder").agg(F.max_by("file", "depth").alias("_file")))
    inherited = stored(inherited, "folder-licences")

    has = F.col("_own.licence").isNotNull()
    return own.join(inherited, "_folder", "left").select(
        *others, F.when(has, F.col("_own.licence")).otherwise(F.col("_file.licence")).alias("licence"),
        F.when(has, F.col("_own.similarity")).alias("similarity"),
        F.when(has, F.col("path")).otherwise(F.col("_file.path")).alias("licence_from"))
