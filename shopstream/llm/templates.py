"""A small template language for chat texts, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and these tags::

    {% for x in list %} .. {% endfor %}      loop.index, loop.first and loop.last are set
    {% if a %} .. {% elif b %} .. {% else %} .. {% endif %}
    {% set x = expression %}
    {% generation %} .. {% endgeneration %}  what a model should learn to write

Expressions have text, whole numbers, true, false, none, names, ``a.b`` and
``a['b']``, ``+ == != < > <= >= in and or not``, brackets, and ``value | filter``.
A dash inside a tag's bracket (``{%- -%}``) strips the white space beside it.

Templates are sandboxed: a name is looked up among the given values only, ``a.b``
is an entry of a mapping or list, never an attribute of a Python object, nothing can
be called but the given filters, and loops run over given lists only.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

#: A piece of output, and whether it lies within a generation tag.
Piece = tuple[str, bool]
Filters = Mapping[str, Callable[[Any], Any]]

TAGS = re.compile(r"(\s*\{[{%]-|\{[{%])(.*?)(-[%}]\}\s*|[%}]\})", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>[=!<>]=|[-+<>()\[\].|=]))""", re.DOTALL)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
COMPARISONS = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge, "in": lambda a, b: a in b}
CONSTANTS = {"true": True, "false": False, "none": None}
FILTERS: Filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}


class TemplateError(ValueError):
    """The template isn't valid, or needs something it wasn't given."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: what it does, its operands, and a constant, name or text."""

    kind: str
    parts: tuple = ()
    value: Any = None


@dataclass
class Parser:
    """Recursive descent over one template."""

    filters: Filters
    tags: list[tuple[str, str]] = field(default_factory=list)
    tokens: list[tuple[str, str]] = field(default_factory=list)

    def parse(self, source: str) -> Node:
        at = 0
        for tag in TAGS.finditer(source):
            self.tags.append(("text", source[at : tag.start()]))
            self.tags.append(("print" if "{{" in tag[1] else "tag", tag[2].strip()))
            at = tag.end()
        self.tags.append(("text", source[at:]))
        self.tags.reverse()
        tree, end = self.block(())
        return tree

    def block(self, ends: tuple[str, ...]) -> tuple[Node, str]:
        """Nodes up to one of the ending tags, and that tag."""
        nodes = []
        while self.tags:
            kind, body = self.tags.pop()
            if kind == "text":
                nodes.append(Node("constant", value=body))
            elif kind == "print":
                nodes.append(self.whole(body))
            elif body.split(" ")[0] in ends:
                return Node("block", tuple(nodes)), body
            else:
                nodes.append(self.tag(body))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("block", tuple(nodes)), ""

    def tag(self, body: str) -> Node:
        word, _, rest = body.partition(" ")
        if word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+(.*)", rest, re.DOTALL)):
            return Node("for", (self.whole(loop[2]), self.block(("endfor",))[0]), loop[1])
        if word == "if":
            body, end = self.block(("elif", "else", "endif"))
            other = Node("block")
            if end.startswith("elif"):
                other = self.tag(end.removeprefix("el"))
            elif end == "else":
                other, _ = self.block(("endif",))
            return Node("if", (self.whole(rest), body, other))
        if word == "set" and (given := re.fullmatch(r"\s*(\w+)\s*=(.*)", rest, re.DOTALL)):
            return Node("set", (self.whole(given[2]),), given[1])
        if body == "generation":
            return Node("generation", (self.block(("endgeneration",))[0],))
        raise TemplateError(f"unknown tag {body!r}")

    def whole(self, source: str) -> Node:
        """The expression that makes up all of ``source``."""
        found, at = [], 0
        source = source.rstrip()
        while at < len(source):
            token = TOKEN.match(source, at)
            if not token:
                raise TemplateError(f"can't read {source[at:]!r}")
            found.append((token.lastgroup, token[token.lastgroup]))
            at = token.end()
        self.tokens = found[::-1]
        node = self.either()
        if self.tokens:
            raise TemplateError(f"{self.tokens[-1][1]!r} is out of place in {source!r}")
        return node

    def take(self, *signs: str) -> str | None:
        """The next token, if it is one of these words or signs."""
        if self.tokens and self.tokens[-1][0] != "text" and self.tokens[-1][1] in signs:
            return self.tokens.pop()[1]
        return None

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take(*COMPARISONS):
            node = Node("compare", (node, self.joined()), sign)
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("add", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.entry()
        while self.take("|"):
            name = self.tokens.pop()[1] if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = Node("filter", (node,), name)
        return node

    def entry(self) -> Node:
        node = self.atom()
        while sign := self.take(".", "["):
            if sign == ".":
                key = Node("constant", value=self.tokens.pop()[1] if self.tokens else "")
            else:
                key = self.either()
                self.expect("]")
            node = Node("entry", (node, key))
        return node

    def atom(self) -> Node:
        kind, text = self.tokens.pop() if self.tokens else ("end", "")
        if kind == "text":
            return Node("constant", value=re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if kind == "number":
            return Node("constant", value=int(text))
        if kind == "name":
            return Node("constant", value=CONSTANTS[text]) if text in CONSTANTS else Node("name", value=text)
        if text == "(":
            node = self.either()
            self.expect(")")
            return node
        raise TemplateError(f"expected a value, not {text!r}")

    def expect(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"missing {sign!r}")


OPERATORS: dict[str, Callable] = {"add": operator.add, "not": operator.not_}


def entry_of(value: Any, key: Any) -> Any:
    """An entry of a mapping or list; none if it has no such entry."""
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if key < len(value) else None
    raise TemplateError(f"{key!r} is not an entry")


def folded(node: Node, filters: Filters) -> Node:
    """The tree with everything computed that depends on no given value."""
    parts = tuple(folded(p, filters) for p in node.parts)
    node = Node(node.kind, parts, node.value)
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        merged: list[Node] = []
        for part in (inner for p in parts for inner in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "constant" and merged and merged[-1].kind == "constant":
                merged[-1] = Node("constant", value=shown(merged[-1].value) + shown(part.value))
            elif part != Node("constant", value=""):
                merged.append(part)
        return Node("block", tuple(merged))
    if node.kind in ("add", "not", "compare", "and", "or", "filter", "entry") and all(p.kind == "constant" for p in parts):
        return Node("constant", value=valued(node, filters)({}))
    return node


def shown(value: Any) -> str:
    return "" if value is None else str(value)


def valued(node: Node, filters: Filters) -> Callable[[Mapping], Any]:
    """A closure that computes an expression from the given values."""
    parts = [valued(p, filters) for p in node.parts]
    match node.kind:
        case "constant":
            return lambda given, value=node.value: value
        case "name":
            return lambda given, name=node.value: given.get(name)
        case "and":
            return lambda given: parts[0](given) and parts[1](given)
        case "or":
            return lambda given: parts[0](given) or parts[1](given)
        case "entry":
            return lambda given: entry_of(parts[0](given), parts[1](given))
        case "filter":
            return lambda given, use=filters[node.value]: use(parts[0](given))
        case "compare":
            return lambda given, use=COMPARISONS[node.value]: use(parts[0](given), parts[1](given))
    return lambda given, use=OPERATORS[node.kind]: use(*[p(given) for p in parts])


def written(node: Node, filters: Filters, learned: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """A closure that yields the output of a node; it may set names in the given values."""
    if node.kind == "block":
        parts = [written(p, filters, learned) for p in node.parts]

        def block(given: dict) -> Iterator[Piece]:
            for part in parts:
                yield from part(given)

        return block
    if node.kind == "generation":
        return written(node.parts[0], filters, True)
    if node.kind == "if":
        condition, body, other = valued(node.parts[0], filters), *[written(p, filters, learned) for p in node.parts[1:]]
        return lambda given: (body if condition(given) else other)(given)
    if node.kind == "for":
        values, body = valued(node.parts[0], filters), written(node.parts[1], filters, learned)

        def loop(given: dict) -> Iterator[Piece]:
            items = values(given) or []
            if not isinstance(items, (list, tuple)):
                raise TemplateError("only lists can be looped over")
            for i, item in enumerate(items):
                yield from body({**given, node.value: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}})

        return loop
    value = valued(node.parts[0] if node.kind == "set" else node, filters)
    if node.kind == "set":

        def assign(given: dict) -> Iterator[Piece]:
            given[node.value] = value(given)
            yield from ()

        return assign
    return lambda given: iter([(shown(value(given)), learned)])


@dataclass
class Template:
    """A compiled template; ``render`` yields its output in pieces."""

    tree: Node
    filters: Filters

    def __post_init__(self) -> None:
        self.write = written(self.tree, self.filters)

    def render(self, **given: Any) -> Iterator[Piece]:
        return self.write(dict(given))

    def around_loop(self, name: str) -> tuple[Template, Template, Template]:
        """What comes before, within and after the one loop over the list ``name``, as templates of their own."""
        parts = self.tree.parts
        found = [i for i, p in enumerate(parts) if p.kind == "for" and p.parts[0] == Node("name", value=name)]
        if len(found) != 1:
            raise TemplateError(f"expected one loop over {name}, outside all other tags")
        blocks = parts[: found[0]], (parts[found[0]].parts[1],), parts[found[0] + 1 :]
        return tuple(Template(Node("block", b), self.filters) for b in blocks)


def compile_template(source: str, filters: Filters = FILTERS) -> Template:
    """Parse a template, fold its constants and build its closures. Raises TemplateError where it isn't valid."""
    tree = folded(Parser(filters).parse(source), filters)
    return Template(tree, filters)
