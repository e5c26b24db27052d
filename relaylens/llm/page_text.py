"""Main text of web pages, found by a recurrent network that labels blocks.

A page becomes the sequence of its text blocks.  Each block is described by hashed
vectors of its tag path (tag names, classes and ids of the elements around it) and of
its words.  A small bidirectional LSTM, written in numpy, reads the sequence both ways
and decides for each block, in the light of the whole page, whether it is main text.

The network learns from a bounded sample of the pages themselves.  Elements whose names
say what they hold label these pages' blocks.  Copies of the pages in made-up layouts, with
headings, lists, quotes and code under known, unknown or no names, teach it to do without any
one name; they also serve where no page names its main text.

Tags are read as browsers read them, in time linear in the page, however broken it is.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import bounded_batches

#: Pages that the network learns from, at most.
SAMPLE_PAGES = 120
#: Made-up layouts in which it sees each of them.
LAYOUTS = 4
HIDDEN = 12
_PATH, _WORDS = 64, 16
_INPUTS = _PATH + _WORDS + 4
#: Blocks, padding included, that the network labels at a time.
_CELLS = 1 << 16

# A quote opens a value only after "=".  What never ends lasts to the end of the page, so nothing is read twice.
_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|select|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)((?:[^>=]|{_VALUE})*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.I)
#: Elements that stand inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_P = frozenset("p div h1 h2 h3 h4 h5 h6 ul ol li table section article aside nav header footer form main blockquote pre dl".split())

# Names, or parts of names, of elements that hold the main text, and of elements that never do.
_MAIN = frozenset("article main content post entry story".split())
_OTHER = frozenset(
    "nav navbar navigation header footer aside form button menu breadcrumb breadcrumbs pagination sidebar ad ads advert advertisement promo sponsored "
    "banner notice cookie cookies consent newsletter subscribe comment comments related share".split())
# Such names tell how a page is laid out, not what an element holds: "has-sidebar".
_LAYOUT = ("has-", "with-", "no-", "without-")


@functools.lru_cache(1 << 14)
def _name_vector(name: str) -> np.ndarray:
    out, h = np.zeros(_PATH, np.float32), zlib.crc32(name.encode("utf-8", "replace"))
    out[h % _PATH] += 1
    out[(h >> 16) % _PATH] -= 1
    return out


@dataclass(frozen=True)
class Place:
    """Where a block stands: the summed vectors of all names around it, and whether any tells what it holds."""

    vector: np.ndarray
    main: bool = False
    other: bool = False

    def inside(self, tag: str, names: str = "") -> Place:
        """The place within an element of this tag and these class names, ids and roles."""
        whole = [] if tag in ("html", "body") else [n for n in names.lower().split() if not n.startswith(_LAYOUT)]
        parts = {tag, *whole, *(part for n in whole for part in re.split("[-_]+", n))}
        return Place(
            self.vector + sum(_name_vector(n) for n in sorted(parts)), self.main or not _MAIN.isdisjoint(parts), self.other or not _OTHER.isdisjoint(parts))


_TOP = Place(np.zeros(_PATH, np.float32))


@dataclass
class Block:
    place: Place
    text: str
    linked: float


def page_blocks(page: str | None) -> list[Block]:
    """Text blocks in page order: character references decoded, white space runs as one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, Place]] = [("", _TOP)]
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append(Block(stack[-1][1], joined, min(1.0, linked / len(joined))))
        text, linked = [], 0

    def leave() -> str:
        tag, _ = stack.pop()
        opened[tag] -= 1
        return tag

    page, at = page or "", 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            text.append(page[at : found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not found[2]
        if not tag or tag in INLINE or tag == "br":
            continue
        close()
        if found[2]:
            while opened[tag] and leave() != tag:
                pass
        elif tag not in _EMPTY:
            if stack[-1][0] == "p" and tag in _ENDS_P or stack[-1][0] == tag == "li":
                leave()
            names = " ".join(value for values in _NAMES.findall(found[4]) for value in values)
            stack.append((tag, stack[-1][1].inside(tag, names)))
            opened[tag] += 1
    text.append(page[at:])
    close()
    return blocks


def _vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    for row, block in zip(out, blocks):
        words = block.text.split()
        row[:_PATH] = np.clip(block.place.vector, -2, 2)
        slots = np.fromiter((zlib.crc32(w.encode()) % _WORDS for w in words), np.int64, len(words))
        row[_PATH : _PATH + _WORDS] = np.bincount(slots, minlength=_WORDS) / len(words)
        row[-4:] = np.log1p(len(words)) / 5, block.linked, block.place.main, block.place.other
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM over block vectors with one output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        rows = _INPUTS + HIDDEN + 1
        self.gates = [rng.normal(0, 0.15, (rows, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in self.gates:
            w[-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        self.out = rng.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, w: np.ndarray, x: np.ndarray, real: np.ndarray, learn: bool) -> tuple[np.ndarray, list]:
        """Hidden states for ``x`` (time, page, input), and the steps to learn from; padding leaves the state as it is."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = np.concatenate([x[t], h, np.ones((len(h), 1), np.float32)], axis=1)
            a = z @ w
            i, f, o = (_sigmoid(a[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, here = np.tanh(a[:, 3 * HIDDEN :]), real[t][:, None]
            new = f * c + i * g
            if learn:
                steps.append((z, i, f, o, g, c, new))
            h, c = np.where(here, o * np.tanh(new), h), np.where(here, new, c)
            states[t] = h
        return states, steps

    def chances(self, x: np.ndarray, real: np.ndarray, learn: bool = False) -> tuple[np.ndarray, tuple]:
        ahead, a = self._run(self.gates[0], x, real, learn)
        back, b = self._run(self.gates[1], x[::-1], real[::-1], learn)
        h = np.concatenate([ahead, back[::-1], np.ones((*real.shape, 1), np.float32)], axis=2)
        return _sigmoid(h @ self.out), (h, a, b)

    def _gradient(self, w: np.ndarray, steps: list, real: np.ndarray, d_states: np.ndarray) -> np.ndarray:
        total, dh, dc = np.zeros_like(w), 0.0, 0.0
        for t in range(len(steps) - 1, -1, -1):
            z, i, f, o, g, before, new = steps[t]
            here = real[t][:, None]
            dh = dh + d_states[t]
            th = np.tanh(new)
            d_new = np.where(here, dc + dh * o * (1 - th * th), 0)
            da = np.concatenate([d_new * g * i * (1 - i), d_new * before * f * (1 - f), np.where(here, dh * th, 0) * o * (1 - o), d_new * i * (1 - g * g)], axis=1)
            total += z.T @ da
            dh = np.where(here, (da @ w.T)[:, _INPUTS : _INPUTS + HIDDEN], dh)
            dc = np.where(here, d_new * f, dc)
        return total

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 14, rate: float = 0.02, seed: int = 0) -> BlockLabeller:
        """Learns from pages' block vectors and labels (Adam on the mean log-loss)."""
        rng = random.Random(seed)
        weights = [*self.gates, self.out]
        first, second, n = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            rng.shuffle(pages)
            for at in range(0, len(pages), 32):
                some = pages[at : at + 32]
                x, real = _padded([v for v, _ in some])
                y = np.zeros(real.shape, np.float32)
                for k, (_, label) in enumerate(some):
                    y[: len(label), k] = label
                p, (h, a, b) = self.chances(x, real, learn=True)
                d = np.where(real, p - y, 0) / max(1, real.sum())
                dh = d[..., None] * self.out
                grads = [
                    self._gradient(self.gates[0], a, real, dh[..., :HIDDEN]),
                    self._gradient(self.gates[1], b, real[::-1], dh[::-1, :, HIDDEN:-1]),
                    np.einsum("tp,tph->h", d, h)]
                n += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
        return self

    def main_text(self, pages: list[list[Block]]) -> list[str]:
        """Each page's main blocks, parted by blank lines."""
        out = [""] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: -len(pages[i]))
        while order:  # pages of like length side by side
            side_by_side = max(1, min(128, _CELLS // len(pages[order[0]])))
            some, order = order[:side_by_side], order[side_by_side:]
            p, _ = self.chances(*_padded([_vectors(pages[i]) for i in some]))
            for k, i in enumerate(some):
                out[i] = "\n\n".join(b.text for b, keep in zip(pages[i], p[:, k] > 0.5) if keep)
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), _INPUTS), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, True
    return x, real


def _named(block: Block) -> bool:
    return block.place.main and not block.place.other


# Elements of made-up layouts, from the outside in, as tag or tag.name; "?" stands for a name that tells nothing.
_AROUND_MAIN = ["article", "main", "main article", "div.content", "div.post", "div.entry-content", "section.article-body", "div.story", "div.post-content", "div.?", "div.?", "div.? div.?", "section.?", "div", "table tr td", ""]
_IN_MAIN = ["p", "p", "p", "p", "p", "p.?", "h2", "h3", "ul li", "ol li", "pre", "blockquote", "blockquote p", "table tr td", "dl dd", "figure figcaption", "div", "section p", "div.? p", ""]
_BEFORE = ["header", "div.header", "nav ul li", "div.menu ul li", "div.? ul li", "ul.? li", "div.ad", "div.notice p", "div.cookie p", "div.banner", "header.? h1", "div.site-header p"]
_AFTER = ["footer", "div.footer p", "aside p", "div.sidebar p", "div.comments div.comment p", "section.comments p", "form", "form p", "div.related li", "div.ad", "div.share", "div.? ul li", "aside ul li", "div.site-footer"]
_BETWEEN = ["aside p", "div.ad", "form", "nav ul li", "footer", "div.comments p", "header", "div.related ul li"]


def _made_up(place: Place, path: str, rng: random.Random) -> Place:
    for element in path.split():
        tag, _, name = element.partition(".")
        place = place.inside(tag, f"{rng.getrandbits(32):x}" if name == "?" or not name and rng.random() < 0.1 else name)
    return place


def _other_layout(blocks: list[Block], rng: random.Random) -> tuple[list[Block], list[bool]]:
    """The page in a made-up layout: its main text in other elements, and sections of other kinds with words from the page.

    Where nothing names the main text, text outside links and outside elements named otherwise takes its place.
    """
    main = [b for b in blocks if _named(b)] or [b for b in blocks if not b.place.other and b.linked < 0.5] or blocks
    words = [w for b in blocks for w in b.text.split()]
    body = _TOP.inside("html").inside("body")
    out: list[tuple[Block, bool]] = []

    def section(around: Place, path: str) -> None:
        place = _made_up(around, path, rng)
        linked = float(path.endswith("li") or rng.random() < 0.1)
        # links under no telling name are short
        longest = 40 if place.other else 5
        out.extend((Block(place, " ".join(rng.choices(words, k=rng.randrange(1, longest))), linked), False) for _ in range(rng.randrange(1 if place.other else 3, 7)))

    for path in rng.sample(_BEFORE, rng.randrange(0, 5)):
        section(body, path)
    around = _made_up(body, rng.choice(_AROUND_MAIN), rng)
    short, gap = rng.random() < 0.5, rng.randrange(1, len(main) + 1) if rng.random() < 0.4 else 0
    if rng.random() < 0.5:  # texts of more than a few blocks
        main = rng.choices(main, k=rng.randrange(2, 12))
    for i, b in enumerate(main):
        if i and i == gap:
            section(around, rng.choice(_BETWEEN))
        path = rng.choice(["h1", "h1", "h2", "p"] if i == 0 else _IN_MAIN)
        text = " ".join(rng.choices(b.text.split(), k=rng.randrange(1, 30))) if short else b.text
        out.append((Block(_made_up(around, path, rng), text, rng.choice([0, 0, 0, 0, 0.2, 0.5, 1.0 if around.main else 0])), True))
    for path in rng.sample(_AFTER, rng.randrange(0, 6)):
        section(body, path)
    return [b for b, _ in out], [y for _, y in out]


def learn_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Learns from at most ``sample_pages`` rows of ``pages`` (``page_id, html``), chosen by a hash of their ids."""
    some, order = pages.where("html is not null"), [F.xxhash64("page_id"), F.col("page_id")]
    # only ids are sorted, so no task sends whole pages that aren't used
    chosen = some.select("page_id").orderBy(*order).limit(sample_pages).distinct()
    sample = some.join(F.broadcast(chosen), "page_id", "left_semi").orderBy(*order).select("html").limit(sample_pages)
    rng, examples = random.Random(0), []
    for row in sample.collect():
        blocks = page_blocks(row.html)
        known = [(blocks, [_named(b) for b in blocks])] if any(map(_named, blocks)) else []
        for some, labels in [*known, *(_other_layout(blocks, rng) for _ in range(LAYOUTS if blocks else 0))]:
            examples.append((_vectors(some), np.array(labels, np.float32)))
    return BlockLabeller().fit(examples)


def extract_pages(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    A null or empty page, and one without main text, has an empty text.
    """
    bounded_batches(pages.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = labeller.main_text([page_blocks(p.as_py()) for p in batch["html"]])
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(of, "page_id bigint, url string, text string, n_chars bigint")
