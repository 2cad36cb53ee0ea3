"""Balance items across windows with the multiway largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence


def balance(sizes: Sequence[int], max_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items of positive ``sizes`` into at most ``max_windows`` windows; return each one's load and items.

    Each item starts as its own partial partition. The two partitions with the largest spread (maximum
    minus minimum window load) are merged repeatedly until one remains, pairing the heaviest windows of
    one with the lightest of the other so that the spreads cancel. A partition stores only its non-empty
    windows, in a heap, so the cost of a merge scales with the smaller partition.
    """
    # Heap entries are (negated spread, first item, maximum load, window heap). Ties are broken by item order.
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, first_item, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        smaller.sort()
        # The smaller partition's heaviest windows fill the empty slots, so only the rest need merging.
        num_to_merge = max(0, len(larger) + len(smaller) - max_windows)
        for i in reversed(range(num_to_merge)):
            load, items = heapq.heappop(larger)
            load += smaller[i][0]
            items += smaller[i][1]
            smaller[i], max_load = (load, items), max(max_load, load)
        for window in smaller:
            heapq.heappush(larger, window)
        min_load = larger[0][0] if len(larger) == max_windows else 0
        heapq.heappush(partitions, (min_load - max_load, first_item, max_load, larger))
    return partitions[0][3] if partitions else []
