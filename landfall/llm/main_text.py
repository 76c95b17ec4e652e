"""Main text of web pages by composite text density.

A page is read into a tree of its elements. Every element has a density: characters per tag,
lowered for text in links, by the formula of Sun, Song and Liao (2011). The sum of its children's
densities tells an article, which has many dense parts, from a single dense one. The element with
the largest sum is the seed; it grows to its parent as long as that holds more dense parts, where
dense is measured by the least density on the path from the seed up to the body. Forms and elements
whose names tell of something else than an article are left out before, unless they wrap the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.frames import widened

#: A comment, declaration or tag. Quotes count behind an equals sign alone, so that a stray one ends nothing.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea noscript template iframe svg".split())
#: Elements whose text stands in a block of its own.
_BLOCK = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table
    tbody tfoot thead tr ul""".split())
#: What an opening tag closes, and the elements that such closing doesn't reach beyond.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
_SCOPE = frozenset("article aside body div dl footer form header main nav ol section table ul".split())
_DROPPED = frozenset("""head script style title noscript template iframe svg nav aside footer button select
    textarea input menu dialog object canvas audio video""".split())
_DROPPED_ROLE = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
#: Words in a class or an id that name what isn't the article.
_DROPPED_NAME = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|
    newsletter|subscribe|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|disqus|
    replies|respond|related|recommend\w*|share|sharing|social|widget|login|signup|toolbar|pagination)(?=$|[\s_-])""", re.X | re.I)
#: Elements that a name can condemn; headings and paragraphs belong to what they stand in.
_NAMED = frozenset("article div section header ul ol dl table form details figure center span a".split())
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


class _Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "doubtful", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful, self.parts = tag, parent, dropped, doubtful, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def _judged(tag: str, attributes: str, stack: list[_Element]) -> tuple[bool, bool]:
    """Whether an element is dropped for certain, and whether it is unless it wraps the article."""
    if tag in _DROPPED:
        return True, False
    if tag in ("html", "body", "main"):
        return False, False
    if tag == "header" and not any(e.tag in ("article", "main") for e in stack):
        return True, False
    if not attributes.strip():
        return False, tag == "form"
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    # The id of a section is the anchor of its heading, whatever words that has.
    named = tag in _NAMED and bool(_DROPPED_NAME.search(found.get("class", "")) or tag != "section" and _DROPPED_NAME.search(found.get("id", "")))
    if tag == "article":
        return False, named
    return ("hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in _DROPPED_ROLE
            or "display:none" in found.get("style", "").replace(" ", "").lower()), named or tag == "form"


def _drop_doubtful(elements: list[_Element]) -> None:
    """Drops doubtful elements that hold no article, main or h1 element; on pages without article and
    main elements, those with most of the text stay too. Articles with a doubtful name, such as
    comments, are kept but don't vouch for what is around them."""
    if not any(e.doubtful for e in elements):
        return
    held, wraps = {}, set()
    for e in reversed(elements):
        if not e.dropped:
            held[e] = held.get(e, 0) + sum(len(p.strip()) for p in e.parts if isinstance(p, str))
            held[e.parent] = held.get(e.parent, 0) + held[e]
            if e in wraps or e.tag in ("main", "h1") or e.tag == "article" and not e.doubtful:
                wraps |= {e, e.parent}
    marked = any(e.tag in ("article", "main") and not e.dropped and not e.doubtful for e in elements)
    for e in elements:
        e.dropped = (e.dropped or e.parent is not None and e.parent.dropped
                     or e.doubtful and e.tag != "article" and e not in wraps and (marked or 2 * held[e] <= held[elements[0]]))


def parse(page: str) -> list[_Element]:
    """All elements in page order, the root first. Text of dropped elements is left out."""
    root = _Element("html", None)
    elements, stack, at = [root], [root], 0
    # No tag ends behind the last bracket, so none is looked for there.
    last = page.rfind(">") + 1
    while m := _TOKEN.search(page, at, last):
        if m.start() > at and not stack[-1].dropped:
            stack[-1].parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)
            continue
        tag = m[2].lower()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in _SCOPE and tag not in _SCOPE:
                    break
            continue
        closed = ("p",) if tag in _BLOCK else ()
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in closed or stack[i].tag in _CLOSES.get(tag, ()):
                del stack[i:]
                break
            if stack[i].tag in _SCOPE:
                break
        dropped, doubtful = _judged(tag, m[3], stack)
        element = _Element(tag, stack[-1], stack[-1].dropped or dropped, doubtful)
        elements.append(element)
        stack[-1].parts.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not m[3].endswith("/"):
            stack.append(element)
    if not stack[-1].dropped:
        stack[-1].parts.append(page[at:])
    _drop_doubtful(elements)
    return elements


def _measure(elements: list[_Element]) -> None:
    for e in reversed(elements):
        if e.dropped:
            continue
        e.chars += sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags
    whole = elements[0]
    of_page = whole.link_chars / max(1, whole.chars)
    for e in elements:
        if e.chars and not e.dropped:
            tags, links, plain = max(1, e.tags), max(1, e.link_chars), max(1, e.chars - e.link_chars)
            base = math.log(e.chars / plain * e.link_chars + of_page * e.chars + math.e)
            e.density = e.chars / tags * max(0.0, math.log(e.chars / links * tags / max(1, e.link_tags)) / math.log(base + 1))
        if e.parent:
            e.parent.sum += e.density


def _main(elements: list[_Element]) -> _Element:
    seed = max(elements, key=lambda e: e.sum)
    path, e = [], seed
    while e:
        path.append(e)
        e = e.parent
    least = min(e.density for e in path)
    # An article is taken whole, with its short headings, and grows like any seed, within main at most.
    seed = next((e for e in path if e.tag in ("article", "main")), seed)
    while seed.parent and seed.tag not in ("body", "main") and (seed.parent.chars == seed.chars or any(
            isinstance(p, _Element) and p is not seed and p.density >= least > 0 for p in seed.parent.parts)):
        seed = seed.parent
    return seed


def _blocks(top: _Element) -> Iterator[str]:
    held, waiting = [], [("open", top)]
    while waiting:
        kind, part = waiting.pop()
        if kind == "text":
            held.append(part)
        elif kind == "break":
            yield "".join(held)
            held = []
        elif not part.dropped:
            block = part.tag in _BLOCK
            waiting += [("break", None)] * block
            waiting += [("text", html.unescape(p)) if isinstance(p, str) else ("open", p) for p in reversed(part.parts)]
            if block:
                waiting.append(("break", None))
            elif part.tag in ("br", "td", "th"):
                held.append(" ")
    yield "".join(held)


def main_text(page: str) -> str:
    """The article of a page: its blocks, white space in each turned into single spaces, joined by
    an empty line. A page without text gives an empty one."""
    elements = parse(page)
    _measure(elements)
    return "\n\n".join(b for b in (" ".join(b.split()) for b in _blocks(_main(elements))) if b)


def extract_main_text(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """Every page with the main text of its markup; a column named like it is replaced. Null and
    empty pages give an empty text; repeated rows are read each; an empty table gives an empty one."""
    rows = pages.drop(into) if into != source else pages.withColumnRenamed(source, f"{source}_markup")
    place = rows.columns.index(source if into != source else f"{source}_markup")

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            texts = [main_text(p) if p else "" for p in t.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*t.columns, pa.array(texts, pa.string())], [*t.schema.names, into])
    return rows.mapInArrow(run, widened(rows, f"`{into}` string"))
