"""The main text of web pages, without the template that a site's pages share.

Pages of one host come from a few templates.  Tokens (tags and blocks of text,
told apart by the elements around them) that occur equally often on the same
pages have the same occurrence vector and form a class.  A class is valid if its
tokens come in one order on all pages and if it lies in one slot, the gap between
two neighbouring tokens, of another class.  The valid classes, nested in this
way, are the host's template.  Text is read from the slots that are left; slots
that hold links on all pages (menus, adverts, teasers) and parts that their
tags name as menus, forms and the like are left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import fresh_dir
from quarry.sources.files import read_table

#: A class is part of the template from this many pages and this share of the host's pages on.
LEAST_PAGES, LEAST_SHARE = 4, 0.5
#: A slot is one of links if they hold this share of its text on all pages together.
LINKED_SHARE = 0.8

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|<[!?][^>]*>""", re.S)
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style title textarea noscript template iframe svg select button object canvas annotation audio video".split())
#: Elements that stand inside a line and don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup "
                   "time tt u var wbr input link meta math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot msup msub msubsup "
                   "munder mover munderover mstyle mfenced mtable mtr mtd".split())
#: Elements, and words in a class, id or role, that mark what is not the article.
ASIDE = frozenset("nav footer aside form dialog menu head".split())
ASIDE_WORD = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|"
                        r"sidebar|widget|cookies?|consent|popup|modal|newsletter|social|comments?|disqus|replies|contentinfo|complementary|"
                        r"(?:notice|alert|subscribe|share|related|recommended|form|search|login)"
                        # These also begin names of content, such as form-factor, unless a part of a page follows.
                        r"(?=$|\s|[_-](?:articles?|bar|block|box|button|content|container|group|icons?|inner|items?|links?|list|news|posts?|"
                        r"section|stories|topics?|videos?|widget|wrap)))(?=$|[\s_-])", re.I)
#: How much to trust what marks parts other than the article: class names and elements, elements,
#: elements but forms (some sites wrap the whole page in one).
WORDS, ELEMENTS, NO_FORMS = LEVELS = range(3)
#: Unmarked text must be so many times longer than the text of all marked articles to be the main text.
OUTWEIGHS = 3
#: The rest of a class name that tells how a page is laid out, such as has-sidebar.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|without|no)[_-]\S*", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end is often left out, so that nothing can be told from being inside one.
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option".split())


def is_aside(name: str, names: str, inside: bool, level: int = WORDS) -> bool:
    """Whether an element is none of the article; ``inside`` tells that it is part of one.

    An article's own header belongs to it.
    """
    if name in ("article", "main", "body", "html", "header"):
        return name == "header" and not inside
    words = ASIDE_WORD.findall(LAYOUT.sub("", names)) if level == WORDS else []
    return name in ASIDE and (name != "form" or level < NO_FORMS) or any(not inside or w.lower().strip(" \t\r\n\f_-") != "header" for w in words)


#: Where a block stands: in a part that is none of the article, in none that is marked, in an article.
OUTSIDE, UNMARKED, INSIDE = range(3)


class Marks:
    """Follows whether a place of a page is in a part marked as none of the article, and whether it is in one.

    ``level`` is one of ``LEVELS``.
    """

    def __init__(self, level: int):
        self.level, self.skipped, self.depth, self.main = level, "", 0, 0

    def open(self, name: str, names: str) -> None:
        if self.skipped and (name in ("main", "body") or name == "article" and not ASIDE_WORD.search(LAYOUT.sub("", names))):
            self.skipped = ""  # the marked part was never closed
        if self.skipped:
            self.depth += name == self.skipped
        elif name not in VOID and is_aside(name, names, self.main > 0, self.level):
            self.skipped, self.depth = name, 1
        elif name in ("article", "main"):
            self.main += 1

    def close(self, name: str) -> None:
        if self.skipped:
            self.depth -= name == self.skipped
            self.skipped = self.skipped if self.depth and name not in ("body", "html") else ""
        elif name in ("article", "main"):
            self.main = max(0, self.main - 1)

    def state(self) -> int:
        return OUTSIDE if self.skipped else INSIDE if self.main else UNMARKED


class Part(NamedTuple):
    """A tag or a block of text; ``states`` has one state per level, ``linked`` counts characters in links."""

    token: int
    text: str | None = None
    states: tuple[int, ...] = ()
    linked: int = 0


class Template(NamedTuple):
    """The class of every token (0 if the class is not valid) and the slots that hold links."""

    classes: Mapping[int, int]
    linked: frozenset[tuple[int, int]]


def number(token: str, inside: int = 0) -> int:
    return xxhash.xxh64_intdigest(token.encode("utf-8", "replace"), inside & (1 << 64) - 1) - (1 << 63)


def parts_of(html: str) -> tuple[list[Part], bool]:
    """Tags and blocks of text in page order, after token 0 for the page itself; and whether the page has an article."""
    parts, line, around, opened, unclosed = [Part(0)], [], [("", "", 0)], Counter(), set()
    marks, states = [Marks(level) for level in LEVELS], (UNMARKED,) * len(LEVELS)
    at, in_link, linked, article = 0, False, 0, False

    def end_block():
        nonlocal linked
        text = " ".join(unescape("".join(line)).split())
        if text:
            parts.append(Part(number(text, around[-1][2]), text, states, min(linked, len(text))))
        line.clear()
        linked = 0

    while at < len(html):
        m = TAG.search(html, at)
        line.append(html[at:m.start() if m else len(html)])
        linked += len(line[-1]) * in_link
        if not m:
            break
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        opening = not (m[1] or m[4])
        if opening and name in HIDDEN:
            if name == "svg" and (m[3] or m[6] or "").endswith("/"):
                continue
            # An element that isn't closed from here on isn't further down either.
            end = None if name in unclosed else re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            if not end:
                unclosed.add(name)
            at = end.end() if end else len(html) if name in ("script", "style", "title", "textarea") else at
            continue
        if name == "br":
            line.append(" ")
        names = " ".join(a or b or c for a, b, c in NAMES.findall(m[3] or m[6] or "")) if opening else ""
        for mark in marks:
            mark.open(name, names) if opening else mark.close(name)
        now = tuple(mark.state() for mark in marks)
        if name not in INLINE or now != states:
            end_block()
        states = now
        if name in INLINE:
            in_link = opening if name == "a" else in_link
            continue
        article |= opening and name in ("article", "main")
        if opening:
            # Numbers in names tell pages apart, not parts of a page.
            token = number(f"<{name} {re.sub('[0-9]+', '0', names)}>", around[-1][2])
            parts.append(Part(token))
            if name not in VOID and name not in OPEN_ENDED:
                around.append((name, names, token))
                opened[name] += 1
        else:
            in_link = False
            while opened[name]:
                last, _, token = around.pop()
                opened[last] -= 1
                if last == name:
                    parts.append(Part(number("</>", token)))
                    break
    end_block()
    return parts, article


def nest(tokens: Sequence[int], classes: Mapping[int, int]) -> tuple[list[tuple[int, int]], dict[int, int]]:
    """The innermost slot (class and number) at every token, and each nested class with a checksum of its order and place.

    Classes out of order form no slots.  Of two classes that cross, the one with more tokens stays.
    """
    found = defaultdict(list)
    for token in tokens:
        if classes.get(token):
            found[classes[token]].append(token)
    orders = {c: list(dict.fromkeys(places)) for c, places in found.items()}
    orders = {c: order for c, order in orders.items() if len(order) > 1 and found[c] == order * (len(found[c]) // len(order))}
    rank = {token: n for order in orders.values() for n, token in enumerate(order)}
    weight = {c: (len(order), c) for c, order in orders.items()}
    crossing, begun = set(), []
    for token in tokens:
        c = classes.get(token)
        if c not in orders or c in crossing:
            continue
        if not rank[token]:
            begun.append(c)
        while begun[-1] != c and c not in crossing:
            if begun[-1] in crossing or weight[begun[-1]] < weight[c]:
                crossing.add(begun.pop())
            else:
                crossing.add(c)
        if c not in crossing and rank[token] == len(orders[c]) - 1:
            begun.pop()
    slots, within, places = [], [(0, 0)], defaultdict(set)
    for token in tokens:
        c = classes.get(token)
        if c in orders and c not in crossing:
            if rank[token]:
                within.pop()
            else:
                places[c].add(within[-1])
            if rank[token] < len(orders[c]) - 1:
                within.append((c, rank[token]))
        slots.append(within[-1])
    return slots, {c: number(f"{orders[c]} {sorted(around)}") for c, around in places.items()}


def token_classes(pages: DataFrame) -> DataFrame:
    """Tokens of every ``host`` whose class has two or more and reaches most pages: ``host``, ``token``, ``class``.

    An occurrence vector is summed up as a checksum over pages, so no task ever sees all pages of a host.
    """
    def count(batches):
        for batch in batches:
            hosts, tokens, vectors = [], [], []
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                page = xxhash.xxh64_intdigest(html.encode("utf-8", "replace"))
                for token, n in Counter(part.token for part in parts_of(html)[0]).items():
                    hosts.append(host)
                    tokens.append(token)
                    vectors.append(xxhash.xxh64_intdigest(b"%d %d" % (page, n)) >> 24)
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(tokens, pa.int64()), pa.array(vectors, pa.int64())], names=["host", "token", "vector"])

    found = (pages.mapInArrow(count, "host string, token long, vector long").groupBy("host", "token")
             .agg(F.count("*").alias("pages"), F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector")).checkpoint())
    # token 0 stands for the page itself, so its count is the host's number of pages
    classes = found.groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.count("*").alias("size"))
    totals = found.where("token = 0").select("host", F.col("pages").alias("every"))
    valid = (classes.join(totals, "host").where((F.col("size") > 1) & (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= LEAST_SHARE * F.col("every")))
             .select("host", "vector"))
    return found.join(valid, ["host", "vector"]).select("host", "token", F.xxhash64("vector").alias("class"))


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table of known size: while that is small, Spark joins it without moving any page."""
    path = fresh_dir(df.sparkSession, "templates")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def host_templates(pages: DataFrame) -> DataFrame:
    """Template of every ``host``: ``tokens`` with their ``classes``, and the ``linked`` slots.

    ``pages`` has ``host`` and ``html``.  Every page reports the order and the
    place of each class; only classes on which all pages agree are valid.
    Texts of the others are the site's own all the same, and get class 0.
    """
    listed = written(token_classes(pages).groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("known"))
                     .select("host", "known.token", "known.class"))

    def arrange(batches):
        for batch in batches:
            rows, templates = [], {}
            for n, (host, html) in enumerate(zip(batch["host"].to_pylist(), batch["html"].to_pylist())):
                if host not in templates:
                    templates[host] = dict(zip(batch["token"][n].as_py(), batch["class"][n].as_py()))
                classes, parts = templates[host], parts_of(html)[0]
                slots, nested = nest([part.token for part in parts], classes)
                rows += [(host, c, -1, nested.get(c), 0, 0) for c in {classes[part.token] for part in parts if part.token in classes}]
                texts = defaultdict(lambda: [0, 0])
                for part, slot in zip(parts, slots):
                    if part.text and part.states[WORDS] == UNMARKED and part.token not in classes:
                        texts[slot][0] += len(part.text)
                        texts[slot][1] += part.linked
                rows += [(host, c, slot, None, *sizes) for (c, slot), sizes in texts.items()]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                  names=["host", "class", "slot", "arrangement", "chars", "linked"])

    slots = (pages.join(listed, "host").mapInArrow(arrange, "host string, class long, slot int, arrangement long, chars long, linked long")
             .groupBy("host", "class", "slot")
             .agg((F.count("arrangement") == F.count("*")).alias("nested"), F.min("arrangement").alias("low"), F.max("arrangement").alias("high"),
                  F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    of_links = (F.col("slot") >= 0) & (F.col("class") != 0) & (F.col("linked") >= LINKED_SHARE * F.col("chars"))
    judged = slots.groupBy("host").agg(
        F.collect_list(F.when((F.col("slot") == -1) & F.col("nested") & (F.col("low") == F.col("high")), F.col("class"))).alias("valid"),
        F.collect_list(F.when(of_links, F.struct("class", "slot"))).alias("linked"))
    kept = F.transform("class", lambda c: F.when(F.array_contains("valid", c), c).otherwise(0))
    return listed.join(judged, "host").select("host", F.col("token").alias("tokens"), kept.alias("classes"), "linked")


def main_text(html: str, template: Template | None) -> str:
    """Blocks of the slots that hold the article, joined by an empty line.

    Slots inside an article that the page marks are read whole: a site may
    carry the same article on many pages.  Marked articles that are much
    shorter than the text of other slots are teasers beside the story and are
    left out.  Where the parts that class names or forms mark hold all text
    that the template lacks, they are wrappers and are read, too.
    """
    known, linked = template or Template({}, frozenset())
    parts, article = parts_of(html)
    slots = nest([part.token for part in parts], known)[0]
    length = lambda texts: sum(map(len, texts))
    for level in LEVELS:
        blocks = [(part, slot) for part, slot in zip(parts, slots) if part.text and part.states[level] != OUTSIDE]
        marked = [part.text for part, _ in blocks if part.states[level] == INSIDE]
        other = [part.text for part, slot in blocks if part.states[level] == UNMARKED and part.token not in known and slot not in linked]
        own = marked if marked and length(other) <= OUTWEIGHS * length(marked) else other
        if own or article:
            break
    return "\n\n".join(own)


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of ``html``; ``url`` tells the host.

    Null or empty pages, and pages without an article, give an empty text.
    Other columns stay.  Pages without a readable host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    html = F.coalesce("html", F.lit(""))
    templates = written(host_templates(pages.select(host.alias("host"), html.alias("html")))).select(
        F.col("host").alias("_host"), "tokens", "classes", F.col("linked.class").alias("linked"), F.col("linked.slot").alias("slots"))
    templates = templates.select("_host", *(F.col(c).alias(f"_{c}") for c in ("tokens", "classes", "linked", "slots")))

    @F.pandas_udf("string")
    def extract(html: pd.Series, host: pd.Series, tokens: pd.Series, classes: pd.Series, linked: pd.Series, slots: pd.Series) -> pd.Series:
        templates, texts = {None: None}, []
        for page, name, *lists in zip(html, host, tokens, classes, linked, slots):
            if name not in templates:
                tokens_, classes_, linked_, slots_ = (values.tolist() for values in lists)
                templates[name] = Template(dict(zip(tokens_, classes_)), frozenset(zip(linked_, slots_)))
            texts.append(main_text(page, templates[name]))
        return pd.Series(texts, dtype=object)

    joined = pages.join(templates, host == F.col("_host"), "left")
    text = extract(html, "_host", "_tokens", "_classes", "_linked", "_slots")
    return joined.withColumn("_text", text).select(*(pages[c] for c in pages.columns if c != column), F.col("_text").alias(column))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    found = with_main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
