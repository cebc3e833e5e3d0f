"""Match a host's template against a page and extract the article from the template's slots."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

from demandkit.llm.html_pages import (
    FLOW_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    is_text_token,
)

# Multipliers for a slot's prose length by markup context, so markup only decides close scores.
_CONTEXT_WEIGHTS = {
    "article": 3,
    "main": 2,
    "": 1,
    "suspect": 1 / 4,
    "header": 1 / 16,
    "furniture": 1 / 16,
}
# Differences in prose length below this many characters are treated as noise.
_NOISE_CHARS = 50
_MENU_LINK_DENSITY = 0.7


class Template:
    """A host's equivalence classes, each with its page count and expected token order.

    `usual_prose` is the mean prose length of each element's slot. It excludes the text of nested
    template elements, and counts each piece of static text only once per host.
    """

    def __init__(self, classes: Sequence[dict] = ()):
        self.pages = [eq_class["pages"] for eq_class in classes]
        self.orders = [
            [member["token"] for member in eq_class["members"]] for eq_class in classes
        ]
        self.class_of = {
            token: class_id
            for class_id, order in enumerate(self.orders)
            for token in order
        }
        self.repeated = set()
        self.usual_prose = Counter()
        counts = {}
        for eq_class in classes:
            for member in eq_class["members"]:
                token, prose = member["token"], member["prose"]
                counts[token] = member["count"]
                if counts[token] > eq_class["pages"]:
                    self.repeated.add(token)
                if is_text_token(token):
                    self.usual_prose[member["slot"]] -= prose - prose / counts[token]
                else:
                    self.usual_prose[member["slot"]] -= prose
                    self.usual_prose[token] += prose
        for token in self.usual_prose.keys() & counts.keys():
            self.usual_prose[token] /= counts[token]

    def valid_tokens(self, page: Page) -> set[int]:
        """Return the tokens of the classes that are correctly ordered and nested on this page."""
        tokens_by_class = defaultdict(list)
        for token in page.tokens:
            if token in self.class_of:
                tokens_by_class[self.class_of[token]].append(token)
        valid_classes = {
            class_id
            for class_id, tokens in tokens_by_class.items()
            if tokens
            == self.orders[class_id] * (len(tokens) // len(self.orders[class_id]))
        }
        while crossing := self._first_crossing(page, valid_classes):
            valid_classes.remove(
                min(crossing, key=lambda i: (self.pages[i], len(self.orders[i])))
            )
        return {token for class_id in valid_classes for token in self.orders[class_id]}

    def _first_crossing(
        self, page: Page, class_ids: set[int]
    ) -> tuple[int, int] | None:
        """Return the first pair of classes that interleave instead of nesting, if any."""
        open_classes = []
        for token in page.tokens:
            if (class_id := self.class_of.get(token)) in class_ids:
                if token == self.orders[class_id][0]:
                    open_classes.append(class_id)
                if open_classes[-1] != class_id:
                    return open_classes[-1], class_id
                if token == self.orders[class_id][-1]:
                    open_classes.pop()
        return None


def extract_main_text(page: Page, template: Template) -> str:
    """Return the article's text blocks in document order, joined by spaces.

    The template only locates the article. It never removes text from it, however often the host
    repeats that text, so the result doesn't depend on how many of the host's pages were crawled.
    """
    valid_tokens = template.valid_tokens(page)
    roles = _resolve_roles(page)
    landmarks = _find_landmarks(page)
    if not (
        main_slot := _find_main_slot(
            page, template, valid_tokens, _resolve_contexts(page, roles)
        )
    ):
        return ""
    if landmark := landmarks[main_slot]:
        region = page.blocks[landmark.start : landmark.end]
    else:
        region = _infer_article_region(page, main_slot, template, valid_tokens)
    # An article nested in the main article is treated as a comment or reply.
    excluded = _find_elements_in_roles(
        page, main_slot, roles, {"furniture", "article"} if landmark else {"furniture"}
    )
    # Treat headers as site boilerplate only when the region spans the whole page.
    if not landmark and len(region) == len(page.blocks):
        headers = _find_elements_in_roles(page, main_slot, roles, {"header"})
        excluded |= {element for element in headers if element.tag not in HEADING_TAGS}
    menu_blocks = _find_menu_blocks(page, main_slot)
    content_blocks = (
        block
        for block in region
        if block.element not in excluded and block not in menu_blocks
    )
    return " ".join(block.text for block in content_blocks)


def find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self that is not paragraph-level."""
    containers = {}
    for element in page.elements:
        is_single_block_div = (
            element.tag == "div"
            and element.end - element.start == 1
            and not element.role
        )
        is_paragraph = (
            element.tag in FLOW_TAGS or is_single_block_div and element.parent.parent
        )
        containers[element] = containers[element.parent] if is_paragraph else element
    return containers


def prose_of(block: Block) -> int:
    """Return the block's prose length: the number of characters outside links."""
    return max(len(block.text) - block.link_chars, 0)


def _find_main_slot(
    page: Page, template: Template, valid_tokens: set[int], contexts: dict[Element, str]
) -> Element | None:
    """Return the template slot with the most prose across the host. Ties go to the first."""
    slots = find_containers(page)
    page_prose = Counter()
    for block in page.blocks:
        if prose_of(block) and contexts[block.element] not in ("furniture", "header"):
            page_prose[slots[block.element]] += prose_of(block)
    mean_prose = {
        slot: template.usual_prose[slot.token]
        for slot in page.elements
        if slot.token in valid_tokens
        and template.usual_prose[slot.token] > 0
        and (slot in page_prose or not _spans_whole_page(page, slot))
    }

    def score_slot(slot: Element) -> tuple[float, int]:
        return (
            mean_prose.get(slot, page_prose[slot]) + _NOISE_CHARS
        ) * _CONTEXT_WEIGHTS[contexts[slot]], page_prose[slot]

    best_slot = max([*mean_prose, *page_prose], key=score_slot, default=None)
    if not mean_prose or score_slot(best_slot)[0] < _NOISE_CHARS:
        return max(
            page_prose,
            key=lambda slot: (_CONTEXT_WEIGHTS[contexts[slot]], page_prose[slot]),
            default=None,
        )
    # An element that is not in the template is content of the nearest enclosing template slot.
    enclosing_slot = next(
        (slot for slot in _self_and_ancestors(best_slot) if slot in mean_prose),
        best_slot,
    )
    return (
        best_slot
        if contexts[best_slot] == "article" or _spans_whole_page(page, enclosing_slot)
        else enclosing_slot
    )


def _resolve_roles(page: Page) -> dict[Element, str]:
    """Map each element to its role, ignoring names like "sidebar-left" on main content wrappers."""
    cumulative_prose = _prefix_sums(map(prose_of, page.blocks))
    cumulative_titles = _prefix_sums(block.element.tag == "h1" for block in page.blocks)

    def has_title(element: Element) -> bool:
        return cumulative_titles[element.end] > cumulative_titles[element.start]

    main_elements = (
        e
        for e in page.elements
        if e.role == "main" or e.tag == "article" and has_title(e)
    )
    wrappers = set(_self_and_ancestors(next(main_elements, None)))
    roles = {}
    for element in page.elements:
        role = element.role
        start = element.start
        end = element.end
        if role in ("named", "suspect"):
            has_most_prose = (
                end - start > 1
                and 2 * (cumulative_prose[end] - cumulative_prose[start])
                > cumulative_prose[-1]
            )
            is_exempt = has_title(element) and (
                has_most_prose or element.tag == "article"
            )
            # An ambiguous name is too weak a signal to separate an element from an adjacent title.
            if role == "suspect" and not _spans_whole_page(page, element.parent):
                is_exempt |= has_title(element.parent)
            role = "" if is_exempt or element in wrappers else role
        roles[element] = "furniture" if role == "named" else role
    return roles


def _resolve_contexts(page: Page, roles: dict[Element, str]) -> dict[Element, str]:
    """Map each element to a `_CONTEXT_WEIGHTS` key based on its own and its ancestors' roles."""
    contexts = {None: ""}
    for element in page.elements:
        parent_context = contexts[element.parent]
        role = roles[element]
        overrides_parent = (
            role == "furniture" or role and parent_context in ("", "main")
        )
        contexts[element] = role if overrides_parent else parent_context
    return contexts


def _find_elements_in_roles(
    page: Page, main_slot: Element, roles: dict[Element, str], target_roles: set[str]
) -> set[Element]:
    """Return elements in `target_roles` that don't contain the main slot, and their descendants."""
    main_ancestors = set(_self_and_ancestors(main_slot))
    matches = set()
    for element in page.elements:
        if (
            element.parent in matches
            or roles[element] in target_roles
            and element not in main_ancestors
        ):
            matches.add(element)
    return matches


def _spans_whole_page(page: Page, element: Element) -> bool:
    return element.end - element.start == len(page.blocks)


def _find_landmarks(page: Page) -> dict[Element, Element | None]:
    """Map each element to its outermost enclosing article, else its main element, else None."""
    landmarks = {None: None}
    for element in page.elements:
        parent_landmark = landmarks[element.parent]
        in_article = parent_landmark and parent_landmark.role == "article"
        is_landmark = element.role in ("article", "main") and not in_article
        landmarks[element] = element if is_landmark else parent_landmark
    return landmarks


def _infer_article_region(
    page: Page, main_slot: Element, template: Template, valid_tokens: set[int]
) -> list[Block]:
    """Return the blocks from the title before the main slot through that slot's last occurrence.

    If the title is inside the slot's parent and that parent doesn't span the whole page, the region
    extends to the end of the parent, stopping at any list of repeated records.
    """
    occurrences = [
        element for element in page.elements if element.token == main_slot.token
    ]
    start, end = occurrences[0].start, occurrences[-1].end
    title_indices = [
        i
        for i, block in enumerate(page.blocks[:end])
        if block.element.tag == "h1" and block.token not in valid_tokens
    ]
    if not title_indices or title_indices[-1] >= start:
        return page.blocks[start:end]
    if not main_slot.parent.parent or title_indices[-1] < main_slot.parent.start:
        return [page.blocks[title_indices[-1]], *page.blocks[start:end]]
    if not _spans_whole_page(page, main_slot.parent):
        token_counts = Counter(page.tokens)
        record_starts = (
            element.start
            for element in page.elements
            if end <= element.start < main_slot.parent.end
            and element.tag == "div"
            and (element.token in template.repeated or token_counts[element.token] > 1)
        )
        end = next(record_starts, max(end, main_slot.parent.end))
    return page.blocks[title_indices[-1] : end]


def _find_menu_blocks(page: Page, main_slot: Element) -> set[Block]:
    """Return the blocks of multi-link, high-link-density elements not containing the main slot."""
    cumulative_chars = _prefix_sums(len(block.text) for block in page.blocks)
    cumulative_link_chars = _prefix_sums(block.link_chars for block in page.blocks)
    cumulative_links = _prefix_sums(block.n_links for block in page.blocks)
    main_ancestors = set(_self_and_ancestors(main_slot))
    menu_blocks = set()
    last_menu_end = 0
    for element in page.elements:
        start, end = element.start, element.end
        if (
            end > last_menu_end
            and cumulative_links[end] - cumulative_links[start]
            >= (3 if element.tag == "p" else 2)
            and cumulative_link_chars[end] - cumulative_link_chars[start]
            >= _MENU_LINK_DENSITY * (cumulative_chars[end] - cumulative_chars[start])
            and element not in main_ancestors
        ):
            menu_blocks.update(page.blocks[start:end])
            last_menu_end = end
    return menu_blocks


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))
