"""A small sandboxed template language for conversations, compiled to Python closures.

    {{ turn.text | escape }}                      an expression, with filters
    {% for turn in turns %} ... {% endfor %}      a loop
    {% if turn.role == "user" %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      text the model learns to produce

Expressions are names, dotted fields, string literals, ``==``, ``!=`` and ``+``. Templates
reach only the values they are given: there are no calls, indexes or attributes of Python objects.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

ESCAPED = re.compile(r"[<>\\]")
UNESCAPE = re.compile(r"\\(.)", re.DOTALL)
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
TOKEN = re.compile(r'\s*(?:"((?:[^"\\]|\\.)*)"|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?)|(==|!=|\+|\|))')
LITERAL = {r"\n": "\n", r"\t": "\t", r"\"": '"', r"\\": "\\"}


def escape(text: str) -> str:
    """Put a backslash before each ``<``, ``>`` and backslash, so no text can contain a control string."""
    return ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Rendered:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _expression(source: str) -> tuple:
    """Parse to ("const", value), ("name", path), ("filter", name, x) or (operator, left, right)."""
    tokens, at = [], 0
    while source[at:].strip():
        found = TOKEN.match(source, at)
        if not found:
            raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
        tokens.append(found)
        at = found.end()

    def operand() -> tuple:
        if not tokens or tokens[0][3]:
            raise TemplateError(f"a value is missing in {source!r}")
        token = tokens.pop(0)
        if token[2]:
            node = ("name", tuple(token[2].split(".")))
        else:
            node = ("const", re.sub(r"\\.", lambda m: LITERAL.get(m[0], m[0]), token[1]))
        while tokens and tokens[0][3] == "|":
            tokens.pop(0)
            name = tokens.pop(0)[2] if tokens else None
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("const", FILTERS[name](node[1])) if node[0] == "const" else ("filter", name, node)
        return node

    def joined() -> tuple:
        node = operand()
        while tokens and tokens[0][3] == "+":
            tokens.pop(0)
            node = _fold("+", node, operand())
        return node

    node = joined()
    if tokens and tokens[0][3] in ("==", "!="):
        operator = tokens.pop(0)[3]
        node = _fold(operator, node, joined())
    if tokens:
        raise TemplateError(f"unexpected {tokens[0][0]!r} in {source!r}")
    return node


def _fold(operator: str, left: tuple, right: tuple) -> tuple:
    if left[0] == right[0] == "const":
        return ("const", {"+": left[1] + right[1], "==": left[1] == right[1], "!=": left[1] != right[1]}[operator])
    return (operator, left, right)


def parse(source: str) -> list[tuple]:
    """The template's syntax tree, with constant expressions and branches folded and neighbouring text joined."""
    root: list[tuple] = []
    stack: list[tuple[str, list, object]] = [("", root, None)]

    def put(node: tuple) -> None:
        body = stack[-1][1]
        if node[0] == "text" and body and body[-1][0] == "text":
            body[-1] = ("text", body[-1][1] + node[1])
        elif node != ("text", ""):
            body.append(node)

    at = 0
    for tag in TAG.finditer(source):
        put(("text", source[at: tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            value = _expression(tag[1])
            put(("text", str(value[1])) if value[0] == "const" else ("value", value))
            continue
        words = tag[2].split(None, 1)
        kind, rest = (words + ["", ""])[:2]
        if kind == "for":
            loop = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+([A-Za-z_]\w*)\s*", rest)
            if not loop:
                raise TemplateError(f"malformed loop: {rest!r}")
            stack.append(("for", [], loop.groups()))
        elif kind == "if":
            stack.append(("if", [], _expression(rest)))
        elif kind == "else" and stack[-1][0] == "if":
            stack.append(("else", [], None))
        elif kind == "generation":
            stack.append(("generation", [], None))
        elif kind in ("endfor", "endgeneration") and stack[-1][0] == kind[3:]:
            name, body, extra = stack.pop()
            put((name, body, extra))
        elif kind == "endif" and stack[-1][0] in ("if", "else"):
            other = stack.pop()[1] if stack[-1][0] == "else" else []
            _, body, test = stack.pop()
            if test[0] == "const":
                for node in body if test[1] else other:
                    put(node)
            else:
                put(("if", body, test, other))
        else:
            raise TemplateError(f"unexpected tag {tag[0]!r}")
    put(("text", source[at:]))
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return root


def _value(node: tuple) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":
        path = node[1]
        if len(path) == 1:
            return lambda scope, name=path[0]: scope[name]
        return lambda scope, name=path[0], part=path[1]: scope[name][part]
    if kind == "filter":
        change, inner = FILTERS[node[1]], _value(node[2])
        return lambda scope: change(inner(scope))
    left, right = _value(node[1]), _value(node[2])
    if kind == "+":
        return lambda scope: left(scope) + right(scope)
    if kind == "==":
        return lambda scope: left(scope) == right(scope)
    return lambda scope: left(scope) != right(scope)


def _body(nodes: list[tuple]) -> Callable[[dict, Rendered], None]:
    steps = [_step(node) for node in nodes]

    def run(scope: dict, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: tuple) -> Callable[[dict, Rendered], None]:
    kind = node[0]
    if kind == "text":
        return lambda scope, out, text=node[1]: out.add(text)
    if kind == "value":
        value = _value(node[1])
        return lambda scope, out: out.add(value(scope))
    body = _body(node[1])
    if kind == "for":
        item, items = node[2]

        def loop(scope: dict, out: Rendered) -> None:
            for value in scope[items]:
                body({**scope, item: value}, out)

        return loop
    if kind == "generation":

        def generation(scope: dict, out: Rendered) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return generation
    test, other = _value(node[2]), _body(node[3])
    return lambda scope, out: (body if test(scope) else other)(scope, out)


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the template's values to its text and the spans inside generation markers."""
    body = _body(parse(source))

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        body(values, out)
        return "".join(out.parts), out.spans

    return render
