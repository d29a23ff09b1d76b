"""A minimal DOM tree built with the standard library's HTML parser."""

from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attributes = {name: value or "" for name, value in attributes}

    @property
    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    @property
    def text(self):
        return "".join(
            item if isinstance(item, str) else item.text for item in self.content
        )

    def descendants(self):
        for child in self.children:
            yield child
            yield from child.descendants()

    def all(self, *tags, token=None, whole=None, part=None, **attrs):
        """Find descendants by tag, class (`token`: one name, `whole`: exact, `part`: substring) and other attributes."""
        return [
            node
            for node in self.descendants()
            if node.tag in tags
            and (token is None or token in node.attributes.get("class", "").split())
            and (whole is None or whole == node.attributes.get("class"))
            and (part is None or part in node.attributes.get("class", ""))
            and all(
                node.attributes.get(name.replace("_", "-")) == value
                for name, value in attrs.items()
            )
        ]

    def first(self, *tags, **filters):
        """Return the first matching descendant, or raise `IndexError` if there is none."""
        return self.all(*tags, **filters)[0]

    def first_text(self, *tags):
        return next((node.text for node in self.all(*tags)), None)

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent.tag else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes, self.open[-1])
        self.open[-1].content.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.open) if node.tag == tag]:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].content.append(data)


@lru_cache(maxsize=5_000)
def parse(body):
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    return builder.open[0]
