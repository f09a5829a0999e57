"""Resolve the subset of CSS that controls element visibility, from inline styles and embedded style sheets."""

import re
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

# Properties read from style sheets, mapped to the values that hide an element.
HIDING_STYLES = {"display": ("none",), "visibility": ("hidden", "collapse")}

# Style sheets often hide these only until a script has run, so users still see the page.
_ROOT_TAGS = ("body", "html")

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"|'[^'\n]*+'""", re.DOTALL
)
_NAME = re.compile(r"[.#]?[\w-]+")
_PLAIN_SELECTOR = re.compile(r"\*?(?:[.#]?[\w-]++)*+")


class StyleSheet:
    """Rules for ``HIDING_STYLES`` properties, indexed by a tag, class or id that the selector requires.

    Selectors made only of those are matched exactly. Any other rule, such as one that depends on media, ancestors or
    state, is treated as conditional: it never hides an element, but may override a lower-priority rule that would.
    """

    def __init__(self, css: str = ""):
        self.rules = defaultdict(list)
        for order, (selector, declarations, is_conditional) in enumerate(
            _parse_rules(css)
        ):
            subject = _PLAIN_SELECTOR.match(re.split(r"[\s>+~]", selector)[-1])[0]
            is_exact = subject == selector and not is_conditional
            required = _NAME.findall(subject) or ["*"]
            specificity = (
                selector.count("#"),
                sum(map(selector.count, ".[:")),
                len(_NAME.findall(selector)),
            )
            for name, value, important in declarations:
                if is_exact or value not in HIDING_STYLES[name]:
                    priority = important, False, specificity, order
                    self.rules[required[-1]].append(
                        (set(required), (priority, name, value if is_exact else ""))
                    )

    def style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve an element's properties. Precedence is ``!important``, then inline, specificity and source order."""
        if not self.rules and "style" not in attributes:
            return {}
        inline = _parse_declarations(attributes.get("style", ""))
        declarations = [
            ((important, True), name, value) for name, value, important in inline
        ]
        if tag not in _ROOT_TAGS:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {"*", tag, f"#{attributes.get('id', '')}", *classes}
            declarations += [
                rule
                for name in names
                for required, rule in self.rules.get(name, ())
                if required <= names
            ]
        resolved = {
            name: value for _, name, value in sorted(declarations, key=itemgetter(0))
        }
        return {name: value for name, value in resolved.items() if value}


def _parse_rules(css: str) -> Iterator[tuple[str, list[tuple[str, str, bool]], bool]]:
    """Yield each selector, its ``HIDING_STYLES`` declarations, and whether its rule is nested or uses a selector function."""
    selector_stack = []
    for text, brace in re.findall(
        r"([^{}]*+)([{}]|\Z)", _COMMENT_OR_STRING.sub("", css.lower())
    ):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            declarations = [
                decl for decl in _parse_declarations(text) if decl[0] in HIDING_STYLES
            ]
            if declarations and "@" not in selectors:
                for selector in filter(None, map(str.strip, selectors.split(","))):
                    yield selector, declarations, bool(
                        selector_stack
                    ) or "(" in selectors


def _parse_declarations(text: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each declaration's property name, value and ``!important`` flag."""
    for declaration in filter(None, text.split(";")):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        yield name.strip(), value.strip(), bool(important)
