"""Personal data in texts: fixed formats, and credentials that a model recognises.

E-mail and IP addresses, card and telephone numbers follow fixed formats and
are always reported.  Beside them, generous patterns propose overlapping spans
of other letters and digits; boosted trees judge each by its form and context,
and those above a calibrated threshold are reported as ``secret``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.boosting import BoostedTrees, fit
from quarry.session import work_root
from quarry.sources.files import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
#: Groups of alike proposals that the trees learn from, about, at most.
GROUPS = 30_000
#: Steps to 1 by which shares are told apart when proposals are grouped: the finest that keeps to ``GROUPS`` is used.
STEPS = (64, 16, 4, 1, 0)
#: Share of right finds among those the threshold lets through, on candidates kept from training.
PRECISION = 0.99

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
#: What every IP address has; searching for this alone is much faster.
DOTTED = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NAME = "(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)"
#: Proposals: long runs with a digit, quoted strings, and whatever follows an equals sign or colon.
RUN = re.compile(r"[A-Za-z0-9_+/-]+")
RUN_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_+/-")
DIGITS = re.compile("[0-9]+")
QUOTED = re.compile(r'"[^"\s]{6,}"')
MARK, VALUE = re.compile("[=:]"), re.compile(r"\s?[^\s\"]{6,}")
#: A quoted value after a naming word may have spaces.
PHRASE = re.compile(NAME + r"""["']?\s?[=:]\s?(["'])((?:(?!\1)[^\n]){6,})\1""", re.I)
#: What every such value has before it; searching for this alone is much faster.
QUOTE_MARK = re.compile(r"""[=:]\s?["']""")
NAMED = re.compile(NAME + r"(\W{0,4})$", re.I)
KEY_FORM = re.compile(r"AKIA[A-Z0-9]{16}")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of addresses and numbers, by kind, then start.

    Each kind's matches are the leftmost that don't overlap; one that fails
    its check is dropped and not tried again at another place.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", domain.end() if domain else at + 1)
    found += [("ip", *m.span()) for m in (IP.finditer(text) if DOTTED.search(text) else ())
              if all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in m.group().split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group()) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return found


def long_runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of ten or more letters, digits and ``_+/-`` with a digit, found by their digits."""
    end = 0
    for m in DIGITS.finditer(text):
        start = m.start()
        if start >= end:
            while start > end and text[start - 1] in RUN_LETTERS:
                start -= 1
            end = RUN.match(text, start).end()
            if end - start >= 10:
                yield start, end


def marked_values(text: str) -> Iterator[re.Match]:
    """What follows an equals sign or colon, from left to right without overlaps."""
    end = 0
    for mark in MARK.finditer(text):
        value = VALUE.match(text, mark.end()) if mark.end() >= end else None
        if value:
            end = value.end()
            yield value


def proposals(text: str) -> list[tuple[int, int]]:
    """Overlapping spans that may be credentials; long runs count only with a digit."""
    found = set(long_runs(text))
    values = [*QUOTED.finditer(text)]
    if "=" in text or ":" in text:
        values += marked_values(text)
        if QUOTE_MARK.search(text):
            found.update(m.span(2) for m in PHRASE.finditer(text))
    for m in values:
        own = m.group()
        start = m.start() + len(own) - len(own.lstrip(" \t\n\""))
        end = m.end() - len(own) + len(own.rstrip(".,;\""))
        if end - start >= 6:
            found.add((start, end))
    return sorted(found)


def clear_of(spans: list[tuple[int, int]], taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The spans, in order of their start, that overlap none of those taken."""
    left = sorted((a, b) for _, a, b in taken)
    out, at, reach = [], 0, 0
    for start, end in spans:
        while at < len(left) and left[at][0] <= start:
            reach = max(reach, left[at][1])
            at += 1
        if reach <= start and (at == len(left) or end <= left[at][0]):
            out.append((start, end))
    return out


def is_named(text: str, start: int, end: int) -> bool:
    """Whether a naming word stands before the span.

    A span without a digit has to be its value, too: after an equals sign, or
    after a colon and in quotes or last in its line.  "The secret: always
    smile" names nothing.
    """
    name = NAMED.search(text[max(0, start - 24):start])
    if not name or any(map(str.isdecimal, text[start:end])):
        return bool(name)
    return "=" in name[1] or ":" in name[1] and (name[1][-1] in "\"'" or text[end:end + 1] in ("", "\r", "\n"))


def features(text: str, start: int, end: int) -> list[float]:
    """Form and context of a span; the last two tell of a naming word or mark before it."""
    own = text[start:end]
    n, counts = len(own), Counter(own)
    shares = [sum(map(test, own)) / n for test in (str.isdecimal, str.isupper, str.islower)]
    spread = -sum(c / n * np.log2(c / n) for c in counts.values())
    changes = sum(a.isdecimal() != b.isdecimal() for a, b in zip(own, own[1:])) / n
    hexadecimal = float(all(c in "0123456789abcdefABCDEF" for c in own))
    before, after = text[max(0, start - 24):start], text[end:end + 1]
    return [n, *shares, 1 - sum(shares), spread, changes, hexadecimal, len(counts) / n, float(own[0].isdecimal()),
            float(after in ("", " ", "\n", '"')), float(before[-1:] in ("=", '"', ":")), float(is_named(text, start, end))]


def is_named_secret(text: str, start: int, end: int) -> bool:
    """What training takes for a credential: a value named as one, or an access key's fixed form."""
    return bool(KEY_FORM.fullmatch(text, start, end)) or is_named(text, start, end)


#: Number of features, and which of them are 0 or 1.
WIDTH, FLAGS = 13, (7, 9, 10, 11, 12)


@dataclass
class SecretModel:
    trees: BoostedTrees
    threshold: float

    def find(self, text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """The best-scored spans that overlap neither each other nor those taken."""
        spans = clear_of(proposals(text), taken)
        if not spans:
            return []
        scores = self.trees.scores(np.array([features(text, *s) for s in spans]))
        found: list[tuple[int, int]] = []
        last: dict[int, int] = {}
        for score, a, b in sorted(((s, *span) for s, span in zip(scores, spans) if s >= self.threshold), key=lambda x: (-x[0], x[1] - x[2], x[1])):
            cells = range(a >> 5, (b >> 5) + 1)
            if not any(found[i][0] < b and a < found[i][1] for c in cells for i in last.get(c, ())):
                for c in cells:
                    last.setdefault(c, []).append(len(found))
                found.append((a, b))
        return [("secret", a, b) for a, b in sorted(found)]


def training_groups(docs: DataFrame) -> pd.DataFrame:
    """All proposals of all documents, summed up in groups of alike ones.

    A group has its ``size``, its mean features (``f0`` and on), its class
    ``secret``, and whether it is ``kept`` from training to set the threshold
    by.  Kept are a third of the documents, and a third of those with
    credentials, so that few credentials serve both.  Yes-or-no features are
    equal within a group; the others are the closer, the fewer kinds of
    proposals there are, and equal if those are few.
    """
    work_root(docs.sparkSession)
    names = [f"f{i}" for i in range(WIDTH)]

    def propose(batches):
        for batch in batches:
            rows = []
            for text, doc in zip(batch["text"], batch["doc"]):
                spans = proposals(text)
                secret = [is_named_secret(text, *s) for s in spans]
                rows += [(*features(text, *s), own, any(secret), doc) for s, own in zip(spans, secret)]
            yield pd.DataFrame(rows, columns=[*names, "secret", "holds_secret", "doc"])

    # 52 bits, as percentiles are found in doubles
    texts = docs.where(F.col("text").isNotNull()).select("text", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12).alias("doc"))
    found = texts.mapInPandas(propose, ", ".join(f"{n} double" for n in names) + ", secret boolean, holds_secret boolean, doc long").checkpoint()

    def alike(steps: int | None) -> list[F.Column]:
        if steps is None:
            return [F.col(n) for n in names]
        scaled = {0: F.log2("f0") / 4, 5: F.col("f5") / 4}  # length and spread go beyond 1
        return [F.col(n) if i in FLAGS else F.round(scaled.get(i, F.col(n)) * steps) for i, n in enumerate(names)]

    kinds = found.agg(F.percentile_approx(F.when(F.col("secret"), F.col("doc")), 1 / 3, 10_000).alias("bound"),
                      *(F.approx_count_distinct(F.xxhash64("secret", *alike(s))).alias(str(s)) for s in (None, *STEPS))).first()
    steps = next((s for s in (None, *STEPS) if 2 * kinds[str(s)] <= GROUPS), STEPS[-1])
    kept = F.when(F.col("holds_secret"), F.col("doc") <= F.lit(kinds["bound"])).otherwise(F.pmod("doc", F.lit(3)) == 0)
    return (found.groupBy("secret", kept.alias("kept"), *(c.alias(f"k{i}") for i, c in enumerate(alike(steps))))
            .agg(F.count(F.lit(1)).cast("double").alias("size"), *(F.avg(n).alias(n) for n in names))
            .select("secret", "kept", "size", *names).toPandas().sort_values(["secret", "kept", *names], ignore_index=True))


def train_secret_model(docs: DataFrame) -> SecretModel:
    """Fit on the proposals of all documents, labelled by :func:`is_named_secret`.

    Every proposal is also given without its context, so that the form alone has
    to tell.  Those that are no credentials are given once more as if named, with
    little weight, so that a name tells where a form was never seen.  A third of
    the documents sets the threshold: midway between the lowest score at which at
    least ``PRECISION`` of the finds are right and the next.  Without proposals of both classes nothing passes it.
    """
    rows = training_groups(docs)
    if rows["secret"].nunique() < 2:
        return SecretModel(fit(np.zeros((0, WIDTH)), []), 2.0)
    x, y, size = rows[[f"f{i}" for i in range(WIDTH)]].to_numpy(), rows["secret"].to_numpy(bool), rows["size"].to_numpy()
    kept = rows["kept"].to_numpy(bool)
    own = ~kept if (~kept & y).any() else ~kept | y  # credentials of a single document serve both
    bare = x.copy()
    bare[:, -2:] = 0
    named, plain = x[own & ~y], size[own & ~y]
    named[:, -1] = 1
    as_named = plain * (size[own] @ x[own, -1] / 8 / max(1.0, plain.sum()))
    trees = fit(np.r_[x[own], bare[own], named], np.r_[y[own], y[own], np.ones(len(named), bool)], counts=np.r_[size[own], size[own], as_named])
    scores, right, weight = np.r_[trees.scores(x[kept]), trees.scores(bare[kept])], np.r_[y[kept], y[kept]], np.r_[size[kept], size[kept]]
    order = np.argsort(-scores, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order] * weight[order]) / np.cumsum(weight[order]) >= PRECISION)
    ranked = np.r_[scores[order], 0.0]
    return SecretModel(trees, max(0.5, float(ranked[good[-1]:][:2].mean())) if len(good) else 2.0)


def spans_of(text: str | None, model: SecretModel) -> list[tuple[str, int, int]]:
    if not text:
        return []
    found = fixed_formats(text)
    return found + model.find(text, found)


def with_personal_data(docs: DataFrame, column: str = "spans") -> DataFrame:
    """Add every find as an array of ``kind``, ``start``, ``end`` (code points, end exclusive).

    Finds are ordered by kind as in ``KINDS``, then start.  Null and empty
    texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_secret_model(docs))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(text):
        return text.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in spans_of(t, shared.value)])

    return docs.withColumn(column, find("text"))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put ``<kind>`` for every span; overlapping ones become one, named by the first."""
    out, at, last = [], 0, -1
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[at:start], f"<{kind}>"]
        last = at = max(last, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; other columns and texts stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(train_secret_model(docs))

    @F.pandas_udf("string")
    def clean(text):
        return text.map(lambda t: t and redacted(t, spans_of(t, shared.value)))

    return docs.withColumn("text", clean("text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts by kind and the places."""
    found = with_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
