"""Page layout alignment by simple tree matching (Yang, 1991), with main content and boilerplate detection."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from wakeline.llm.dom import HEADING_TAGS, Node, Page
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Elements that occur within body text and never contain a whole article.
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())
# Tags, and words in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion footer header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)


class Layout:
    """A DOM tree with text removed and identical siblings merged. Its nodes, called *slots*, are numbered in preorder."""

    def __init__(self, labels: Sequence[str], parents: Sequence[int]):
        self.labels = list(labels)
        self.parents = list(parents)

    @cached_property
    def children(self) -> list[list[int]]:
        children = [[] for _ in self.labels]
        for slot, parent in enumerate(self.parents[1:], 1):
            children[parent].append(slot)
        return children

    def within(self, roots: Sequence[int]) -> set[int]:
        """Return the given slots and all their descendants."""
        subtree_slots = set(roots)
        subtree_slots.update(
            slot for slot, parent in enumerate(self.parents) if parent in subtree_slots
        )
        return subtree_slots

    def namesakes(self, slot: int) -> list[int]:
        """Return the slot and, if it is a section or has a class or other name, its siblings with the same label."""
        label = self.labels[slot]
        if slot == 0 or not ("." in label or label == "section"):
            return [slot]
        return [
            sibling
            for sibling in self.children[self.parents[slot]]
            if self.labels[sibling] == label
        ]


def build_layout(page: Page) -> tuple[Layout, dict[Node, int]]:
    """Build a page's layout and its element-to-slot mapping. Each label is a tag plus its first three names."""
    shape_ids, shape_id_by_node = {}, {}
    for node in reversed(page.nodes):
        shape = (
            node.tag,
            node.names[:3],
            *dict.fromkeys(shape_id_by_node[child] for child in node.children),
        )
        shape_id_by_node[node] = shape_ids.setdefault(shape, len(shape_ids))
    labels = []
    parents = []
    slots = {}
    slot_by_node = {None: -1}
    for node in page.nodes:
        slot_by_node[node] = slots.setdefault(
            (slot_by_node[node.parent], shape_id_by_node[node]), len(slots)
        )
        if len(slots) > len(labels):
            labels.append(".".join((node.tag, *node.names[:3])))
            parents.append(slot_by_node[node.parent])
    return Layout(labels, parents), slot_by_node


def align(layout: Layout, template: Layout) -> dict[int, int]:
    """Return the largest layout-to-template slot mapping that preserves labels, ancestry and sibling order."""
    if (layout.labels, layout.parents) == (template.labels, template.parents):
        return {slot: slot for slot in range(len(layout.labels))}
    return dict(_match_subtrees(layout, 0, template, 0))


def _match_subtrees(
    left: Layout, a: int, right: Layout, b: int
) -> list[tuple[int, int]]:
    if left.labels[a] != right.labels[b]:
        return []
    common_labels = {left.labels[x] for x in left.children[a]} & {
        right.labels[y] for y in right.children[b]
    }
    left_children = [x for x in left.children[a] if left.labels[x] in common_labels]
    right_children = [y for y in right.children[b] if right.labels[y] in common_labels]
    matches = [
        [_match_subtrees(left, x, right, y) for y in right_children]
        for x in left_children
    ]
    scores = [[0] * (len(right_children) + 1)]
    for row in matches:
        candidates = (
            max(scores[-1][j + 1], scores[-1][j] + len(pairs))
            for j, pairs in enumerate(row)
        )
        scores.append(list(accumulate(candidates, max, initial=0)))
    pairs, i, j = [(a, b)], len(left_children), len(right_children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += matches[i][j]
    return pairs


def find_content_slot(layout: Layout, weights: Sequence[float]) -> int | None:
    """Return the smallest slot that contains a whole article and most of the text, or None if there is no text.

    `weights` gives the amount of text per slot. An `article` element, or the slot containing the title, needs only a
    fifth of the text, since comments may be longer than the article.
    """
    tags = [label.partition(".")[0] for label in layout.labels]
    totals = list(weights)
    has_title = [tag == "h1" and weight > 0 for tag, weight in zip(tags, weights)]
    for slot in range(len(totals) - 1, 0, -1):
        totals[layout.parents[slot]] += totals[slot]
        has_title[layout.parents[slot]] |= has_title[slot]
    if not totals[0]:
        return None
    slot = 0
    while layout.children[slot] and tags[slot] != "article":
        children = layout.children[slot]
        candidates = [
            child
            for child in children
            if totals[child] > 0.2 * totals[slot] and tags[child] != "header"
        ]
        articles = [
            child
            for child in candidates
            if has_title[child] and len(layout.within([child])) > 2
        ]
        articles = articles or [
            child for child in candidates if tags[child] == "article"
        ]
        best_child = max(articles or children, key=totals.__getitem__)
        direct_weight = weights[slot] + sum(
            totals[child] for child in children if layout.labels[child] == "p"
        )
        is_dominant = (
            totals[best_child] > 0.5 * totals[slot]
            and direct_weight < 0.1 * totals[slot]
        )
        is_container = (
            tags[best_child] not in PROSE_TAGS
            and len(layout.namesakes(best_child)) == 1
        )
        if not (articles or (is_dominant and is_container)):
            break
        slot = best_child
    return slot


def find_boilerplate(page: Page) -> set[Node]:
    """Return the elements marked up as menus, adverts, comments or similar boilerplate, and their descendants.

    Markers on a wrapper around the whole page are ignored, and the title in an article's own header is not flagged.
    """
    char_counts = dict.fromkeys([None, *page.nodes], 0)
    for block in page.blocks:
        char_counts[block.node] += len(block.text) - block.link_chars
    has_main, has_title = set(), set()
    for node in reversed(page.nodes):
        char_counts[node.parent] += char_counts[node]
        for containers, tag in ((has_main, "main"), (has_title, "h1")):
            if node.tag == tag or node in containers:
                containers.update((node, node.parent))
    boilerplate = set()
    in_article = set()
    article_headers = set()
    for node in page.nodes:
        if node.tag in ("article", "main") or node.parent in in_article:
            in_article.add(node)
        markers = _BOILERPLATE_NAMES.intersection(
            node.names
        ) | _BOILERPLATE_TAGS.intersection([node.tag])
        wraps_page = node in has_main or (
            node in has_title and char_counts[node] > 0.5 * char_counts[None]
        )
        in_boilerplate = node.parent in boilerplate
        if node.parent in article_headers or (
            markers == {"header"} and node in in_article and not in_boilerplate
        ):
            article_headers.add(node)
        if (in_boilerplate or (markers and not wraps_page)) and not (
            node.tag == "h1" and node in article_headers
        ):
            boilerplate.add(node)
    return boilerplate
