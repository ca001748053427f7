"""Main text of web pages by scoring the element tree.

Every text block gives points for its length and commas, discounted by the
share of its characters inside links, to the elements that contain it.  The
best container, or the article or main element around it, is the article.
Siblings that score well belong to it too, and so do headings and paragraphs
beside it that are hardly linked; without an article element, also sections of
such paragraphs.  Menus, forms, adverts, comments and the like never count.

A class, an id or a form tag hides an element only beside the article: one
that holds the page's article or most of its unlinked text is a frame around
it, and the rule applies to what else stands inside.  Elements that their own
markup hides from readers are treated alike.

Elements may nest to any depth.

Null, empty or text-free pages give an empty string.  Unclosed and truncated
markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame

from hydrocast.llm.words import map_rows

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:[^<>"']|"[^"<]*"|'[^'<]*')*)>"""
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)", re.S | re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th figcaption".split())
# an opening tag on the left ends an open element on the right
_CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_NEVER = frozenset("aside button dialog footer head label menu nav option select".split())
_FORMS = frozenset(("fieldset", "form"))
_CHROME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comment(?!a)\w*|\w*comments|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# text that can outweigh the article it stands beside
_REMARKS = re.compile(r"(?:^|[\s_-])(?:comment(?!a)\w*|\w*comments|consent|cookies?|disqus|related|replies)(?:$|[\s_-])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"""\bstyle\s*=\s*("[^"]*|'[^']*|[^\s"'>]*)\bdisplay\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])""", re.I)
FAINT = 1e-9  # points that no longer tell containers apart


def main_text(page: str | None) -> str:
    """Text blocks of the article, in page order, parted by an empty line."""
    page = page or ""
    parent, tags, names, hidden, doubtful, in_article = [-1], [""], [""], [False], [False], [False]
    blocks: list[tuple[int, str, float]] = []  # (element, text, share of it inside links)
    buffer: list[str] = []
    here, at, linked, in_link = 0, 0, 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(buffer).split())
        buffer.clear()
        if text and not hidden[here]:
            blocks.append((here, text, min(1.0, linked / len(text))))
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not hidden[here]:
            text = html.unescape(text)
            buffer.append(text)
            linked += len(text) * in_link

    for token in _TOKEN.finditer(page):
        take(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in ("br", "img"):
            buffer.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        elif tag in _BLOCKS:
            flush()
            in_link = False
            if token["end"]:
                node = here
                while node > 0 and tags[node] != tag:
                    node = parent[node]
                here = parent[node] if node > 0 else here
                continue
            node = here
            while node > 0 and tags[node] in _CLOSES.get(tag, ()) or tags[node] == "p":
                node = parent[node]
            here = node
            if tag == "hr":
                continue
            name = " ".join(a or b or c for a, b, c in _NAMED.findall(token["attrs"] or ""))
            parent.append(here)
            tags.append(tag)
            names.append(name)
            hidden.append(hidden[here] or tag in _NEVER or tag == "header" and not in_article[here])
            in_article.append(in_article[here] or tag in ("article", "main"))
            doubtful.append(tag in _FORMS or bool(_UNSEEN.search(token["attrs"] or "")) or tag not in ("html", "body", "article", "main") and bool(_CHROME.search(name)))
            here = len(tags) - 1
    take(page[at:])
    flush()

    if any(doubtful):
        hidden = _beside_article(parent, tags, names, hidden, doubtful, blocks)
        blocks = [b for b in blocks if not hidden[b[0]]]
    if not blocks:
        return ""
    points = [0.0] * len(tags)
    for element, text, density in blocks:
        score = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - density)
        node = parent[element] if tags[element] in _PROSE else element
        while node > 0 and score > FAINT:
            points[node] += score
            node, score = parent[node], score / 2
    weight = [p * (3 if t in ("article", "main") else 1) for p, t in zip(points, tags, strict=True)]
    best = max(range(len(weight)), key=lambda i: (weight[i], -i))
    if not weight[best]:
        best = 0
    kept = {best} if not best else _with_siblings(best, parent, tags, points, blocks)
    keep = [False] * len(tags)
    for i in range(len(tags)):  # parents come before their children
        keep[i] = i in kept or (i > 0 and keep[parent[i]])
    return "\n\n".join(text for node, text, _ in blocks if keep[node])


def _with_siblings(best: int, parent: list[int], tags: list[str], points: list[float],
                   blocks: list[tuple[int, str, float]]) -> set[int]:
    """The article around the best container and the siblings that belong to it."""
    chars, prose = [0] * len(tags), [False] * len(tags)
    for element, text, _ in blocks:
        chars[element] += len(text)
        prose[element] |= tags[element] in _PROSE
    for i in range(len(tags) - 1, 0, -1):
        chars[parent[i]] += chars[i]
        prose[parent[i]] |= prose[i]
    marked = best
    while marked > 0 and tags[marked] not in ("article", "main"):
        marked = parent[marked]
    if marked > 0:
        best = marked
    else:  # frames that hold nothing else
        while parent[best] > 0 and tags[parent[best]] not in ("body", "html") and chars[parent[best]] == chars[best]:
            best = parent[best]
    free = _unlinked(parent, blocks, [False] * len(tags))
    kept = {best}
    for i in range(1, len(tags)):
        if parent[i] == parent[best] and chars[i] and tags[i] != "body":
            judged = tags[i] in _PROSE or marked <= 0 and prose[i]
            if points[i] >= 0.2 * points[best] or judged and free[i] > 0.75 * chars[i]:
                kept.add(i)
    return kept


def _unlinked(parent: list[int], blocks: list[tuple[int, str, float]], skip: list[bool]) -> list[float]:
    """Characters outside links in every element, without the skipped ones."""
    chars = [0.0] * len(parent)
    for element, text, density in blocks:
        if not skip[element]:
            chars[element] += len(text) * (1 - density)
    for i in range(len(parent) - 1, 0, -1):  # children come after their parents
        chars[parent[i]] += chars[i]
    return chars


def _beside_article(parent: list[int], tags: list[str], names: list[str], hidden: list[bool], doubtful: list[bool],
                    blocks: list[tuple[int, str, float]]) -> list[bool]:
    """Hidden elements, with those doubtful ones that are no frame around the article."""
    size = len(parent)
    chars = _unlinked(parent, blocks, hidden)
    frames = [False] * size  # holds a main element
    for i in range(size - 1, 0, -1):
        frames[parent[i]] |= frames[i] or tags[i] == "main" and not hidden[i]
    remarks = [False] * size
    for i in range(1, size):
        remarks[i] = remarks[parent[i]] or (doubtful[i] and not frames[i] and chars[i] < 0.9 * chars[0]
                                            and bool(_REMARKS.search(names[i])))
    chars = _unlinked(parent, blocks, [h or r for h, r in zip(hidden, remarks, strict=True)])
    articles = [i for i in range(1, size) if tags[i] in ("article", "main") and chars[i]]
    least = min(chars[0] / 3, max((chars[i] for i in articles), default=0))
    around = {0}
    for i in articles:
        node = parent[i] if chars[i] >= least else 0
        while node not in around:
            around.add(node)
            node = parent[node]
    gone = list(hidden)
    for i in range(1, size):
        gone[i] = (hidden[i] or gone[parent[i]] or remarks[i]
                   or doubtful[i] and i not in around and 2 * chars[i] <= chars[0])
    return gone


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""
    return map_rows(pages, ["page_id", "url", "html"],
                    lambda ids, urls, texts: [(i, u, main_text(t)) for i, u, t in zip(ids, urls, texts, strict=True)],
                    "page_id long, url string, text string")
