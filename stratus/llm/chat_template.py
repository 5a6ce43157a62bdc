"""Chat templates, compiled: a small template language becomes a syntax tree, then Python closures.

The language has what chat formats need and nothing that reaches the outside:

- ``{{ expression }}`` writes text
- ``{% for name in expression %} ... {% endfor %}``, with ``loop.first``, ``loop.last`` and ``loop.index0``
- ``{% if expression %} ... {% elif ... %} ... {% else %} ... {% endif %}``
- ``{% generation %} ... {% endgeneration %}`` marks the text that a model learns to write

Expressions have strings, whole numbers, names, fields of dictionaries, ``+``,
``==``, ``!=``, ``and``, ``or``, ``not``, brackets and the filters ``trim``,
``upper``, ``lower``, ``escape`` and ``one_line``. Parts without a name are computed once, when
the template is compiled, and conditions known by then leave only their branch.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Turns between control strings. Texts are escaped, so only the template writes a control string.
CHATML = (
    "{% for message in messages %}{{ '<|im_start|>' + message.role|one_line|escape + '\\n' }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text|escape }}{% endgeneration %}"
    "{% else %}{{ message.text|escape }}{% endif %}{{ '<|im_end|>\\n' }}{% endfor %}"
)


def escape(text: str) -> str:
    """Put ``\\`` after each ``<`` that ``|`` or ``\\`` follows, which breaks up every control string."""
    return re.sub(r"<(?=[|\\])", r"<\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(?=[|\\])", "<", text)


def one_line(text: str) -> str:
    """Write line breaks as ``\\n``, and ``\\`` twice, so that a role ends where its line does."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def from_one_line(text: str) -> str:
    """The text that ``one_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {
    "trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape, "one_line": one_line,
}


@dataclass
class Output:
    """Written text and the character ranges of it that a model learns to write."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Node:
    """A step of the tree: its kind, what it holds, and the steps inside it."""

    kind: str
    value: Any = None
    inside: tuple[Node, ...] = ()


Expression = Callable[[dict], Any]
Step = Callable[[dict, Output], None]
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TOKEN = re.compile(r"""\s*('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\d+|[A-Za-z_]\w*|==|!=|[+|.()])""")
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class _Reader:
    """Reads one expression; each method takes what binds at least as strongly as its name says."""

    def __init__(self, source: str) -> None:
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            if not (found := TOKEN.match(source, at)):
                raise ValueError(f"unexpected text in template: {source[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()

    def next_is(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def whole(self) -> Node:
        node = self.either()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0]!r} in template")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.next_is("or"):
            node = Node("or", inside=(node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.next_is("and"):
            node = Node("and", inside=(node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", inside=(self.negated(),)) if self.next_is("not") else self.compared()

    def compared(self) -> Node:
        node = self.added()
        while sign := self.next_is("==", "!="):
            node = Node(sign, inside=(node, self.added()))
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.next_is("+"):
            node = Node("+", inside=(node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while sign := self.next_is("|", "."):
            name = self.tokens.pop(0) if self.tokens else ""
            if not name.isidentifier() or sign == "|" and name not in FILTERS:
                raise ValueError(f"unknown name after {sign!r} in template: {name!r}")
            node = Node("filter" if sign == "|" else "field", name, (node,))
        return node

    def value(self) -> Node:
        token = self.tokens.pop(0) if self.tokens else ""
        if token == "(":
            node = self.either()
            if not self.next_is(")"):
                raise ValueError("missing ) in template")
            return node
        if token[:1] in ("'", '"') and token:
            return Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL))
        if token.isdigit():
            return Node("constant", int(token))
        if token.isidentifier():
            return Node("name", token)
        raise ValueError(f"missing value in template before {token!r}")


OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def fold(node: Node) -> Node:
    """The same expression with every part that holds no name replaced by its value."""
    inside = tuple(map(fold, node.inside))
    if inside and node.kind != "field" and all(x.kind == "constant" for x in inside):
        work = FILTERS[node.value] if node.kind == "filter" else OPERATIONS[node.kind]
        return Node("constant", work(*(x.value for x in inside)))
    return Node(node.kind, node.value, inside)


def parse(source: str) -> Node:
    """The syntax tree of a template, its expressions folded."""
    pieces = [p for p in TAG.split(source) if p]
    tree, end = _block(pieces, ())
    if end:
        raise ValueError(f"unexpected {end!r} in template")
    return tree


def _block(pieces: list[str], ends: tuple[str, ...]) -> tuple[Node, str]:
    """The steps up to a tag that begins with one of ``ends``, and that tag."""
    steps: list[Node] = []
    while pieces:
        piece = pieces.pop(0)
        if piece.startswith("{{"):
            steps.append(Node("write", inside=(fold(_Reader(piece[2:-2]).whole()),)))
            continue
        if not piece.startswith("{%"):
            steps.append(Node("write", inside=(Node("constant", piece),)))
            continue
        tag = piece[2:-2].strip()
        word, _, rest = tag.partition(" ")
        if word in ends:
            return Node("block", inside=tuple(steps)), tag
        if word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            body, _ = _block(pieces, ("endfor",))
            steps.append(Node("for", loop[1], (fold(_Reader(loop[2]).whole()), body)))
        elif word == "if":
            steps.append(_condition(pieces, rest))
        elif word == "generation":
            steps.append(Node("generation", inside=(_block(pieces, ("endgeneration",))[0],)))
        else:
            raise ValueError(f"unexpected {tag!r} in template")
    if ends:
        raise ValueError(f"missing {ends[-1]!r} in template")
    return Node("block", inside=tuple(steps)), ""


def _condition(pieces: list[str], source: str) -> Node:
    test = fold(_Reader(source).whole())
    then, end = _block(pieces, ("elif", "else", "endif"))
    other = Node("block")
    if end.startswith("elif"):
        other = _condition(pieces, end[4:])
    elif end == "else":
        other, _ = _block(pieces, ("endif",))
    if test.kind == "constant":
        return then if test.value else other
    return Node("if", inside=(test, then, other))


def _expression(node: Node) -> Expression:
    if node.kind == "constant":
        return lambda names, value=node.value: value
    if node.kind == "name":
        return lambda names, name=node.value: names.get(name)
    parts = [_expression(x) for x in node.inside]
    if node.kind == "field":
        return lambda names, name=node.value, of=parts[0]: (of(names) or {}).get(name)
    if node.kind == "filter":
        return lambda names, work=FILTERS[node.value], of=parts[0]: work(of(names))
    return lambda names, work=OPERATIONS[node.kind]: work(*(p(names) for p in parts))


def _step(node: Node) -> Step:
    if node.kind == "write":
        text = _expression(node.inside[0])
        return lambda names, out: out.write(str(text(names)))
    if node.kind == "if":
        test, then, other = _expression(node.inside[0]), _step(node.inside[1]), _step(node.inside[2])
        return lambda names, out: (then if test(names) else other)(names, out)
    if node.kind == "for":
        return _loop(node.value, _expression(node.inside[0]), _step(node.inside[1]))
    steps = [_step(x) for x in node.inside]

    def run(names: dict, out: Output) -> None:
        start = out.length
        for step in steps:
            step(names, out)
        if node.kind == "generation":
            out.learned.append((start, out.length))

    return run


def _loop(name: str, items: Expression, body: Step) -> Step:
    def run(names: dict, out: Output) -> None:
        rows = items(names) or []
        for i, row in enumerate(rows):
            body({**names, name: row, "loop": {"index0": i, "first": i == 0, "last": i == len(rows) - 1}}, out)

    return run


def compile_template(source: str) -> Callable[[list[dict]], Output]:
    """A function that writes a conversation, given as a list of dictionaries with ``role`` and ``text``."""
    run = _step(parse(source))

    def render(messages: list[dict]) -> Output:
        out = Output()
        run({"messages": messages}, out)
        return out

    return render


TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation that ``CHATML`` wrote."""
    return [(from_one_line(unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


FORMATTED = "struct<text:string, learned:array<struct<start:int, end:int>>>"


def format_conversations(rows: DataFrame, template: str = CHATML, key: str = "conv_id") -> DataFrame:
    """Write each conversation by ``template``: ``key``, ``text``, and the ranges ``learned`` of generated text.

    ``rows`` holds one turn each, with ``turn``, ``role`` and ``text``. Turns are
    in the order of their number, equal numbers by role and text, and repeated
    rows stay. Null roles and texts are empty; rows with a null ``key`` form one
    conversation. A table without rows has no conversations. Other columns are
    left out. A conversation is one row of the result, so it must fit in memory.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def write(conversations: pa.Array) -> pa.Array:
        render = compile_template(template)
        made = [render(c.as_py() or []) for c in conversations]
        return pa.StructArray.from_arrays([
            pa.array(["".join(m.parts) for m in made], pa.string()),
            pa.array([[{"start": a, "end": b} for a, b in m.learned] for m in made], span),
        ], names=["text", "learned"])

    formatted = F.arrow_udf(write, FORMATTED)("turns")
    return turns.select(key, formatted.alias("f")).select(key, "f.text", "f.learned")


def read_back(text: Column, learned: Column) -> Column:
    """What ``CHATML`` text holds: ``turns`` of role and text, and ``learned``, all generated text, both unescaped."""
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for t, ranges in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            parts = [unescape(t[s["start"]: s["end"]]) for s in ranges or []]
            rows.append({"turns": [{"role": r, "text": x} for r, x in read_turns(t or "")], "learned": "".join(parts)})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("learned", pa.string())]))

    return F.arrow_udf(read, "struct<turns:array<struct<role:string, text:string>>, learned:string>")(text, learned)
