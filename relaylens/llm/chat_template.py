"""A small sandboxed template language for conversations, compiled to Python closures.

Text stands for itself.  Between double braces stands an expression to print, and between
``{%`` and ``%}`` one of these statements; a minus at a mark's inner side drops the white
space beyond the mark::

    {% for message in messages %} ... {% endfor %}
    {% if message.role == 'user' %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}      what a model learns to write

Expressions have texts, whole numbers, true, false, none, names, fields (``message.text`` or
``message['text']``), ``+``, comparisons, ``in``, ``and``, ``or``, ``not``, parentheses and the
filters ``escape``, ``trim``, ``upper`` and ``lower``.  ``loop`` has index, index0, first and last.
A field is only ever looked up in data that was passed in, never on a Python object, and nothing
can be called, so a template can do no more than print.

A template is parsed to a syntax tree, constant parts of the tree are folded, and each node
becomes a closure.  Loops take their items one by one and pieces are yielded as they are
made, so a conversation of any length is never held whole.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

_MARKS = re.compile(r"(\{\{-?|\{%-?)(.*?)(-?\}\}|-?%\})", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[-+<>|.()\[\]=]))", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}
_COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


class TemplateError(ValueError):
    """The template breaks the language's rules, or a value doesn't fit what is done with it."""


class Piece(NamedTuple):
    """A stretch of output and whether a model learns to write it."""

    text: str
    generated: bool


class Node(NamedTuple):
    """One node of the syntax tree; ``parts`` are nodes, texts, numbers or lists of nodes."""

    kind: str
    parts: tuple


class ControlStrings:
    """Strings that mark up a conversation, and how they are kept apart from the same strings in a text.

    In a text a backslash goes behind the first character of each control string, and one more
    where backslashes stand there already, so that ``unescape`` gives back every text exactly.
    """

    def __init__(self, *strings: str) -> None:
        starts = {s[0] for s in strings if len(s) > 1}
        if any(len(s) < 2 or "\\" in s or starts & set(s[1:]) for s in strings):
            raise TemplateError("control strings need two characters or more, no backslash and first characters that stand nowhere else in them")
        self.strings = strings
        found = "|".join(rf"(?<={re.escape(s[0])})\\*(?={re.escape(s[1:])})" for s in strings)
        self._inside = re.compile(found) if found else None

    def escape(self, text: str) -> str:
        return self._inside.sub(lambda m: "\\" + m[0], text) if self._inside else text

    def unescape(self, text: str) -> str:
        return self._inside.sub(lambda m: m[0][1:], text) if self._inside else text


class _Tokens:
    """The tokens of one expression or statement."""

    def __init__(self, source: str) -> None:
        self.source, self.found, at = source, [], 0
        while source[at:].strip():
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.found.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.found.reverse()

    def take(self, *wanted: str) -> str | None:
        """The next token, if it is a sign or name that is wanted."""
        if self.found and self.found[-1][0] in ("sign", "name") and self.found[-1][1] in wanted:
            return self.found.pop()[1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} expected in {self.source!r}")

    def name(self) -> str:
        kind, value = self.found.pop() if self.found else (None, None)
        if kind != "name":
            raise TemplateError(f"a name expected in {self.source!r}")
        return value

    def end(self) -> None:
        if self.found:
            raise TemplateError(f"{self.found[-1][1]!r} not expected in {self.source!r}")


def _either(t: _Tokens) -> Node:
    left = _both(t)
    while t.take("or"):
        left = Node("or", (left, _both(t)))
    return left


def _both(t: _Tokens) -> Node:
    left = _negated(t)
    while t.take("and"):
        left = Node("and", (left, _negated(t)))
    return left


def _negated(t: _Tokens) -> Node:
    return Node("not", (_negated(t),)) if t.take("not") else _compared(t)


def _compared(t: _Tokens) -> Node:
    left = _sum(t)
    if sign := t.take(*_COMPARE, "in"):
        return Node("compare", (sign, left, _sum(t)))
    return left


def _sum(t: _Tokens) -> Node:
    left = _filtered(t)
    while t.take("+"):
        left = Node("add", (left, _filtered(t)))
    return left


def _filtered(t: _Tokens) -> Node:
    value = _value(t)
    while t.take("|"):
        value = Node("filter", (t.name(), value))
    return value


def _value(t: _Tokens) -> Node:
    if t.take("("):
        value = _either(t)
        t.need(")")
    elif not t.found:
        raise TemplateError(f"{t.source!r} ends too early")
    else:
        kind, word = t.found.pop()
        if kind == "text":
            value = Node("constant", (re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.DOTALL),))
        elif kind == "number":
            value = Node("constant", (int(word),))
        elif kind == "name":
            value = Node("constant", (_CONSTANTS[word],)) if word in _CONSTANTS else Node("name", (word,))
        else:
            raise TemplateError(f"{word!r} not expected in {t.source!r}")
    while sign := t.take(".", "["):
        value = Node("field", (value, Node("constant", (t.name(),)) if sign == "." else _either(t)))
        if sign == "[":
            t.need("]")
    return value


class _Parser:
    """Turns a template into a syntax tree."""

    def __init__(self, source: str) -> None:
        self.items: list[tuple[str, str]] = []
        at, strip = 0, False
        for m in _MARKS.finditer(source):
            if m[1][:2].replace("{{", "}}").replace("{%", "%}") != m[3][-2:]:
                raise TemplateError(f"{m[0]!r} begins and ends with different marks")
            self._text(source[at : m.start()], strip, m[1].endswith("-"))
            self.items.append(("print" if m[1].startswith("{{") else "statement", m[2]))
            at, strip = m.end(), m[3].startswith("-")
        self._text(source[at:], strip, False)
        self.items.reverse()

    def _text(self, text: str, left: bool, right: bool) -> None:
        if "{%" in text or "{{" in text:
            raise TemplateError(f"a mark is not closed in {text!r}")
        text = text.lstrip() if left else text
        text = text.rstrip() if right else text
        if text:
            self.items.append(("text", text))

    def body(self, *ends: str) -> tuple[list[Node], str, _Tokens | None]:
        """Nodes up to one of the statements ``ends``; without any, up to the end."""
        nodes: list[Node] = []
        while self.items:
            kind, source = self.items.pop()
            if kind == "text":
                nodes.append(Node("print", (Node("constant", (source,)),)))
                continue
            t = _Tokens(source)
            if kind == "print":
                nodes.append(Node("print", (_either(t),)))
            elif word := t.take(*ends):
                return nodes, word, t
            else:
                nodes.append(self._statement(t))
            t.end()
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return nodes, "", None

    def _statement(self, t: _Tokens) -> Node:
        word = t.name()
        if word == "for":
            name = t.name()
            t.need("in")
            items = _either(t)
            body, _, last = self.body("endfor")
            last.end()
            return Node("for", (name, items, body))
        if word == "if":
            return self._branch(t)
        if word == "set":
            name = t.name()
            t.need("=")
            return Node("set", (name, _either(t)))
        if word == "generation":
            body, _, last = self.body("endgeneration")
            last.end()
            return Node("generation", (body,))
        raise TemplateError(f"no statement {word!r}")

    def _branch(self, t: _Tokens) -> Node:
        test = _either(t)
        t.end()
        body, word, last = self.body("elif", "else", "endif")
        other: list[Node] = []
        if word == "elif":
            other = [self._branch(last)]
        elif word == "else":
            last.end()
            other, _, last = self.body("endif")
        last.end()
        return Node("if", (test, body, other))


def parse(source: str) -> list[Node]:
    """The syntax tree of a template."""
    return _Parser(source).body()[0]


def _is_constant(*nodes: Node) -> bool:
    return all(n.kind == "constant" for n in nodes)


def fold(node: Node, filters: dict[str, Callable[[str], str]]) -> Node:
    """An expression with every part that has one value whatever the data replaced by that value."""
    parts = tuple(fold(p, filters) if isinstance(p, Node) else p for p in node.parts)
    node = Node(node.kind, parts)
    inner = [p for p in parts if isinstance(p, Node)]
    if node.kind in ("and", "or") and _is_constant(parts[0]):
        return parts[1] if bool(parts[0].parts[0]) == (node.kind == "and") else parts[0]
    if inner and _is_constant(*inner):
        return Node("constant", (_expression(node, filters)({}),))
    return node


def fold_body(nodes: Iterable[Node], filters: dict[str, Callable[[str], str]]) -> list[Node]:
    """A body with folded expressions, branches that never change decided and neighbouring texts joined."""
    out: list[Node] = []
    for kind, parts in nodes:
        parts = [fold(p, filters) if isinstance(p, Node) else fold_body(p, filters) if isinstance(p, list) else p for p in parts]
        if kind == "if" and _is_constant(parts[0]):
            found = parts[1] if parts[0].parts[0] else parts[2]
        else:
            found = [Node(kind, tuple(parts))]
        for node in found:
            if node.kind == "print" and _is_constant(node.parts[0]):
                text = _printed(node.parts[0].parts[0])
                if out and out[-1].kind == "print" and _is_constant(out[-1].parts[0]):
                    text = out.pop().parts[0].parts[0] + text
                node = Node("print", (Node("constant", (text,)),))
            out.append(node)
    return out


def _printed(value: Any) -> str:
    if value is None:
        return ""
    if isinstance(value, str | int):
        return str(value).lower() if isinstance(value, bool) else str(value)
    raise TemplateError("only texts and numbers can be printed")


def _field(value: Any, key: Any) -> Any:
    """A field of passed data; what isn't there is none."""
    if isinstance(value, dict):
        return _tried(value.get, key)
    if isinstance(value, list | tuple | str) and type(key) is int:
        return value[key] if key < len(value) else None
    if value is None or isinstance(value, dict | list | tuple | str):
        return None
    raise TemplateError(f"no fields in a {type(value).__name__}")


def _tried(f: Callable, *values: Any) -> Any:
    try:
        return f(*values)
    except TypeError as e:
        raise TemplateError(str(e)) from None


def _expression(node: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    """The closure that works out an expression from the names in scope."""
    kind, parts = node
    inner = [_expression(p, filters) for p in parts if isinstance(p, Node)]
    if kind == "constant":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "filter":
        if parts[0] not in filters:
            raise TemplateError(f"no filter {parts[0]!r}")
        return lambda scope, f=filters[parts[0]], a=inner[0]: f(_printed(a(scope)))
    if kind == "not":
        return lambda scope, a=inner[0]: not a(scope)
    a, b = inner
    if kind == "field":
        return lambda scope: _field(a(scope), b(scope))
    if kind == "and":
        return lambda scope: a(scope) and b(scope)
    if kind == "or":
        return lambda scope: a(scope) or b(scope)
    if kind == "add":
        return lambda scope: _tried(operator.add, a(scope), b(scope))
    if parts[0] == "in":
        return lambda scope: _tried(operator.contains, b(scope), a(scope))
    return lambda scope, f=_COMPARE[parts[0]]: _tried(f, a(scope), b(scope))


def _looped(items: Any) -> Iterator[tuple[Any, dict]]:
    """Items with what ``loop`` tells about them; only one is read ahead."""
    if isinstance(items, str | dict) or not isinstance(items, Iterable):
        raise TemplateError("a loop needs a list")
    items, index = iter(items), 0
    item = next(items, _looped)
    while item is not _looped:
        after = next(items, _looped)
        yield item, {"index": index + 1, "index0": index, "first": index == 0, "last": after is _looped}
        item, index = after, index + 1


def _body(nodes: list[Node], filters: dict[str, Callable[[str], str]], generated: bool) -> Callable[[dict], Iterator[Piece]]:
    """The closure that renders a body."""
    steps = [_step(n, filters, generated) for n in nodes]

    def render(scope: dict) -> Iterator[Piece]:
        for one in steps:
            yield from one(scope)

    return render


def _step(node: Node, filters: dict[str, Callable[[str], str]], generated: bool) -> Callable[[dict], Iterable[Piece]]:
    kind, parts = node
    if kind == "print":
        if _is_constant(parts[0]):
            return lambda scope, piece=(Piece(parts[0].parts[0], generated),): piece
        return lambda scope, value=_expression(parts[0], filters): (Piece(_printed(value(scope)), generated),)
    if kind == "generation":
        return _body(parts[0], filters, True)
    if kind == "if":
        test, yes, no = _expression(parts[0], filters), _body(parts[1], filters, generated), _body(parts[2], filters, generated)
        return lambda scope: yes(scope) if test(scope) else no(scope)
    if kind == "set":
        def keep(scope: dict, name=parts[0], value=_expression(parts[1], filters)) -> tuple:
            scope[name] = value(scope)
            return ()

        return keep
    name, items, body = parts[0], _expression(parts[1], filters), _body(parts[2], filters, generated)

    def repeat(scope: dict) -> Iterator[Piece]:
        for item, loop in _looped(items(scope)):
            yield from body(scope | {name: item, "loop": loop})

    return repeat


def compile_template(source: str, controls: ControlStrings) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template with the names passed to it, piece by piece.

    Raises ``TemplateError`` for a template that can't be read.
    """
    filters = {"escape": controls.escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
    render = _body(fold_body(parse(source), filters), filters, False)
    return lambda **names: render(dict(names))
