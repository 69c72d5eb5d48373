"""Vectorized nearest-neighbour search for comparables, run by each task on its batch of tiles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Areas are passed as an integer part and a fractional part scaled by this factor, so differences are exact.
FRACTION_UNIT = 10**16


def search_tiles(batch: pa.Table, k: int, lookback_days: int) -> pa.Table:
    """Estimate each subject's value from the ``k`` nearest offers in its tile over the preceding ``lookback_days``.

    Subjects on the same day of their period share candidate offers and are processed together. For each subject,
    the nearest offers by area are collected in both directions, and the top ``k`` overall are kept.
    """
    tile = _dictionary_encode(batch["tile"])
    title = _dictionary_encode(batch["title"])
    day, whole, fraction = (
        batch[name].to_numpy() for name in ("day", "whole", "fraction")
    )
    id_rank = pc.rank(batch["id"], tiebreaker="dense").to_numpy()
    is_subject = batch["is_subject"].to_numpy()
    subjects = np.flatnonzero(is_subject)
    offers = np.flatnonzero(~is_subject)

    # Rank all rows by tile and then area. Offers with the same area as a subject belong to the ascending scan.
    area_rank = _dense_rank(tile, whole, fraction)
    candidates = np.full((len(subjects), 2, k), -1)
    for direction, (position, search_side) in enumerate(
        [(area_rank, "left"), (-area_rank, "right")]
    ):
        ranked = offers[np.lexsort((id_rank[offers], -day[offers], position[offers]))]
        ranked_days = day[ranked]
        subject_days = day[subjects]
        for current_day in np.unique(subject_days):
            query_idx = np.flatnonzero(subject_days == current_day)
            recent = ranked[
                (ranked_days < current_day)
                & (ranked_days >= current_day - lookback_days)
            ]
            starts = np.searchsorted(
                position[recent], position[subjects[query_idx]], search_side
            )
            candidates[query_idx, direction] = _scan_offers(
                recent, title[recent], starts, title[subjects[query_idx]], k
            )

    candidates = candidates.reshape(len(subjects), 2 * k)
    subject_idx = subjects[:, None]
    is_invalid = (candidates < 0) | (tile[candidates] != tile[subject_idx])
    sign = np.repeat([1, -1], k)
    borrow, fraction_diff = np.divmod(
        sign * (fraction[candidates] - fraction[subject_idx]), FRACTION_UNIT
    )
    whole_diff = sign * (whole[candidates] - whole[subject_idx]) + borrow
    top_k = np.lexsort(
        (id_rank[candidates], -day[candidates], fraction_diff, whole_diff, is_invalid)
    )[:, :k]
    return _summarise_comparables(
        batch,
        subjects,
        np.take_along_axis(np.where(is_invalid, -1, candidates), top_k, axis=1),
    )


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.to_numpy()


def _dense_rank(*keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys[::-1])
    key_changed = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    ranks = np.zeros(len(order), dtype=np.int64)
    ranks[order[1:]] = np.cumsum(key_changed)
    return ranks


def _scan_offers(
    offers: np.ndarray,
    titles: np.ndarray,
    pos: np.ndarray,
    subject_titles: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the next ``k`` offers from each ``pos``, skipping those with the subject's title and padding with -1."""
    end = len(offers)
    title_changes = np.append(np.flatnonzero(np.diff(titles)) + 1, [end, end + 1])
    offers = np.append(offers, -1)
    titles = np.append(titles, -1)
    matches = []
    for _ in range(k):
        pos = np.where(
            titles[pos] == subject_titles,
            title_changes[np.searchsorted(title_changes, pos, "right")],
            pos,
        )
        matches.append(offers[pos])
        pos = np.minimum(pos + 1, end)
    return np.column_stack(matches)


def _summarise_comparables(
    batch: pa.Table, subjects: np.ndarray, comparables: np.ndarray
) -> pa.Table:
    counts = (comparables >= 0).sum(axis=1)
    row_idx = np.arange(len(subjects))
    prices = np.sort(
        np.where(comparables < 0, np.nan, batch["unit_price"].to_numpy()[comparables]),
        axis=1,
    )
    medians = (prices[row_idx, (counts - 1) // 2] + prices[row_idx, counts // 2]) / 2
    return pa.table(
        {
            "id": batch["id"].take(subjects),
            "comparable_count": pa.array(counts, pa.int32()),
            "nearest_id": batch["id"].take(
                pa.array(comparables[:, 0], mask=counts == 0)
            ),
            "estimate_vnd": pa.array(
                batch["area_m2"].to_numpy()[subjects] * medians, mask=counts == 0
            ),
        }
    )
