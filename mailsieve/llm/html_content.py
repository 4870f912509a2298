"""Main text of web pages, by belief propagation on the page's element tree.

Each block element, and each inline one with a class, id or role, is either main
content or not.  What can be seen of it (tag, words in its class and id, how
much text it holds and how much of that is links) speaks for one or the other,
and an element tends to follow its parent.  Both tendencies are learned from
labelled pages, some of which have no telling tags or names at all.  Messages passed from the leaves to
the root and back give every element's exact probability, and the text of the
probable ones is the result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm.labelled_pages import PAGES

BLOCK_TAGS = frozenset(
    "html head body main article section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
    "thead tbody tfoot tr td th caption form fieldset legend blockquote pre figure figcaption address details summary dialog hr".split()
)
# Blocks that hold a piece of text; they seldom differ from their parent.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address hr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown, or is part of a form.
SILENT_TAGS = frozenset("script style noscript template head title iframe object svg math select option textarea button".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
# All that can stand in a head; any other element or text ends it, closed or not.
HEAD_TAGS = frozenset("title meta link base style script noscript noframes template".split())
# Characters from which a block's own text counts as one step longer.
PROSE = (1, 30, 80, 200)
# Elements that end when one of the given kind starts.
ENDED_BY = {
    "p": BLOCK_TAGS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "option": frozenset(["option"]),
}
# Elements that an unclosed child of these kinds does not reach beyond.
SCOPES = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}

_TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_TAG_STOP = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|["']?([^\s"'>]+))""")
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """An element of the tree and what the model looks at."""

    tag: str
    parent: Element | None
    inline: bool = False
    words: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    label: int | None = None

    @property
    def kind(self) -> int:
        """0 for blocks that divide the page, 1 for blocks of text without a name, 2 for inline elements."""
        return 2 if self.inline else int(self.tag in TEXT_TAGS and not self.words)


def tag_end(page: str, at: int) -> int:
    """Place after the tag that is open at ``at``; the page's end if nothing closes it.

    A ``>`` inside a quoted value belongs to the value.  A quote that is never
    closed, or whose partner stands inside later text, ends with the tag.
    """
    while stop := _TAG_STOP.search(page, at):
        at = stop.end()
        if stop[0] == ">":
            return at
        if not page[max(0, at - 9):at - 1].rstrip().endswith("="):
            continue
        partner = page.find(stop[0], at)
        first = page.find(">", at, partner if partner >= 0 else len(page))
        if partner < 0 or first >= 0 and page[partner + 1:partner + 2].strip(" \t\n\r\f/>"):
            return first + 1 or len(page)
        at = partner + 1
    return len(page)


def parse(page: str) -> tuple[list[Element], list[list[tuple[Element, str]]]]:
    """Elements, parents first, and the blocks of text: pieces with the element that holds each."""
    root = Element("#page", None)
    elements, blocks = [root], []
    open_tags: list[tuple[str, Element]] = [("#page", root)]
    times_open: Counter = Counter()
    text: list[tuple[Element, str]] = []
    links = silent = 0

    def end_block() -> None:
        if any(piece.strip() for _, piece in text):
            blocks.append(text[:])
        text.clear()

    def close(place: int) -> None:
        nonlocal links, silent
        if any(tag in BLOCK_TAGS for tag, _ in open_tags[place:]):
            end_block()
        for tag, _ in open_tags[place:]:
            times_open[tag] -= 1
            links -= tag == "a"
            silent -= tag in SILENT_TAGS
        del open_tags[place:]

    def end_head() -> None:
        if open_tags[-1][0] == "head":
            close(len(open_tags) - 1)

    def add_text(raw: str) -> None:
        if silent and raw.strip():
            end_head()
        if raw and not silent:
            raw = html.unescape(raw) if "&" in raw else raw
            holder = open_tags[-1][1]
            text.append((holder, raw))
            holder.chars += len(raw)
            holder.link_chars += len(raw) if links else 0

    at = 0
    while at < len(page):
        match = _TAG.search(page, at)
        if not match:
            add_text(page[at:])
            break
        add_text(page[at:match.start()])
        if not match[2]:
            closing = "-->" if match[0] == "<!--" else ">"
            at = page.find(closing, match.end()) + len(closing)
            if at < len(closing):
                break
            continue
        at = tag_end(page, match.end())
        tag = match[2].lower()
        if match[1]:
            if times_open[tag]:
                close(next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == tag))
            continue
        attributes = page[match.end():at - 1]
        if tag not in HEAD_TAGS:
            end_head()
        for kind in [k for k, enders in ENDED_BY.items() if tag in enders and times_open[k]]:
            stops = SCOPES.get(kind, ("table", "#page"))
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k][0] == kind:
                    close(k)
                    break
                if open_tags[k][0] in stops:
                    break
        if tag == "br":
            text.append((open_tags[-1][1], " "))
        if tag in VOID_TAGS or attributes.endswith("/") and tag not in BLOCK_TAGS and tag not in RAW_TAGS:
            continue
        holder = open_tags[-1][1]
        element = Element(tag, holder, tag not in BLOCK_TAGS)
        for name, *values in _ATTRIBUTE.findall(attributes) if "=" in attributes else ():
            value = "".join(values)
            if name.lower() in ("class", "id", "role"):
                element.words += _WORD.findall(value.lower())
            elif name == "data-main":
                element.label = int(value)
        if not element.inline:
            end_block()
        # Names inside program text are about the program ("comment", "tag").
        if not element.inline or element.words and not times_open["pre"] and not times_open["code"]:
            elements.append(element)
            holder = element
        open_tags.append((tag, holder))
        times_open[tag] += 1
        links += tag == "a"
        silent += tag in SILENT_TAGS
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
    end_block()
    return elements, blocks


def observations(elements: list[Element]) -> list[list[str]]:
    """What the model sees of each element.

    Class and id words; for blocks also the tag (a header or section within an article
    is another thing than one outside), the share of links in all text below, and how
    much text outside links they hold themselves or in inline elements.
    """
    chars = {id(e): e.chars for e in elements}
    links = {id(e): e.link_chars for e in elements}
    prose = {id(e): e.chars - e.link_chars for e in elements}
    for element in reversed(elements):
        if element.parent is not None:
            chars[id(element.parent)] += chars[id(element)]
            links[id(element.parent)] += links[id(element)]
            prose[id(element.parent)] += prose[id(element)] if element.inline else 0
    seen = []
    within: set[int] = set()
    for element in elements:
        if element.parent is not None and (element.parent.tag == "article" or id(element.parent) in within):
            within.add(id(element))
        words = [f"word {w}" for w in set(element.words)]
        if not element.inline:
            size = chars[id(element)]
            share = "no text" if not size else f"links {min(3, 4 * links[id(element)] // size)}"
            place = " in article" if element.kind == 0 and id(element) in within else ""
            words += [f"tag {element.tag}{place}", share, f"prose {sum(prose[id(element)] >= least for least in PROSE)}"]
        seen.append(words)
    return seen


@dataclass
class ContentModel:
    """Log-odds of what is seen, and how likely elements of each kind follow their parents."""

    odds: dict[str, float]
    follows: list[tuple[float, float, float, float]]
    start: float = 0.05
    empty: float = 0.1

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being main content.

        The tree alone expects small pages to hold none.  Here a page of any
        size holds none with the prior probability ``empty``.
        """
        found, expected_none, none = self.tree_marginals(elements)
        some = (1 - self.empty) * (1 - none) / (1 - expected_none)
        raised = some / (some + self.empty * none / max(expected_none, 1e-300))
        return [min(1.0, p * raised / max(1 - none, 1e-12)) for p in found]

    def tree_marginals(self, elements: list[Element]) -> tuple[list[float], float, float]:
        """Marginals by one pass up the tree and one down; the chance of no main content before and after looking."""
        place = {id(e): k for k, e in enumerate(elements)}
        own = [math.exp(max(-30.0, min(30.0, sum(self.odds.get(o, 0.0) for o in seen)))) for seen in observations(elements)]
        # up[k]: likelihood ratio content : other of all that is seen at or below k.
        up, sent = own[:], [1.0] * len(elements)
        expected_none, none = math.log(1 - self.start), 0.0
        for k in range(len(elements) - 1, 0, -1):
            up[k] = min(max(up[k], 1e-200), 1e200)
            stay_out, go_in, go_out, stay_in = self.follows[elements[k].kind]
            to_other, to_main = stay_out + go_in * up[k], go_out + stay_in * up[k]
            sent[k] = to_main / to_other
            expected_none += math.log(stay_out)
            none -= math.log(to_other)
            parent = place[id(elements[k].parent)]
            up[parent] = min(max(up[parent] * sent[k], 1e-200), 1e200)
        none += expected_none - math.log(1 - self.start + self.start * up[0])
        belief = [up[0] * self.start / (1 - self.start)] + [0.0] * (len(elements) - 1)
        for k in range(1, len(elements)):
            parent = min(max(belief[place[id(elements[k].parent)]] / sent[k], 1e-200), 1e200)
            stay_out, go_in, go_out, stay_in = self.follows[elements[k].kind]
            belief[k] = up[k] * (go_in + parent * stay_in) / (stay_out + parent * go_out)
        return [b / (1 + b) for b in belief], math.exp(expected_none), math.exp(min(none, 0.0))

    def main_text(self, page: str) -> str:
        """Blocks of probable main content, joined by an empty line; empty if there is none."""
        elements, blocks = parse(page)
        content = {id(e) for e, p in zip(elements, self.marginals(elements), strict=True) if p > 0.5}
        kept = (" ".join("".join(text for element, text in block if id(element) in content).split()) for block in blocks)
        return "\n\n".join(text for text in kept if text)

    def extract(self, page: Column) -> Column:
        """Main text column; null and empty pages give an empty text."""
        model = self

        @F.arrow_udf(returnType=T.StringType())
        def texts(pages: pa.Array) -> pa.Array:
            return pa.array([model.main_text(p.as_py() or "") for p in pages], type=pa.string())

        return texts(page)


def fit_content_model(pages: Iterable[str] = PAGES, steps: int = 80, rate: float = 0.4) -> ContentModel:
    """Fit on pages whose main content carries the ``data-main`` mark.

    How often elements follow their parents is counted.  The log-odds of what
    is seen climb the likelihood of the labels: each step adds the difference
    between the true labels and the model's own marginals, scaled by how much
    that log-odds has moved so far.
    """
    turns = [[[1.0, 1.0], [1.0, 1.0]] for _ in range(3)]
    known = []
    for page in pages:
        elements, _ = parse(page)
        labels: dict[int, int] = {}
        for element in elements:
            above = labels.get(id(element.parent), 0)
            labels[id(element)] = above if element.label is None else element.label
            if element.parent is not None:
                turns[element.kind][above][labels[id(element)]] += 1
        known.append((elements, observations(elements), [labels[id(e)] for e in elements]))
    model = ContentModel({}, [tuple(n / sum(pair) for pair in kind for n in pair) for kind in turns])
    moved: Counter = Counter()
    for _ in range(steps):
        change: Counter = Counter()
        for elements, seen, labels in known:
            for what, label, p in zip(seen, labels, model.tree_marginals(elements)[0], strict=True):
                for one in what:
                    change[one] += label - p
        for one, slope in change.items():
            slope -= 0.02 * model.odds.get(one, 0.0)
            moved[one] += slope**2
            model.odds[one] = model.odds.get(one, 0.0) + rate * slope / math.sqrt(moved[one] + 1e-12)
    return model
