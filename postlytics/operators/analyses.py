"""Registry of analyses that read only stored prepared posts, keyed by the names commands use."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from postlytics.operators import (
    accounts,
    breakdowns,
    hashtags,
    places,
    reposts,
    timelines,
)
from postlytics.operators.labelling import with_keyword_label

Analysis = Callable[[DataFrame], DataFrame]


def _wrap_with_labelling(analysis: Analysis) -> Analysis:
    return wraps(analysis)(lambda posts: analysis(with_keyword_label(posts)))


ANALYSES: dict[str, Analysis] = {
    "hourly_timeline": timelines.hourly_timeline,
    "class_timeline": _wrap_with_labelling(timelines.class_timeline),
    "language_class_mix": _wrap_with_labelling(breakdowns.language_class_mix),
    "device_engagement": breakdowns.device_engagement,
    "needs_vs_offers_by_place": places.needs_vs_offers,
    "top_requests_per_place": places.top_requests,
    "request_to_offer_lag": places.request_to_offer_lag,
    "place_volume_spikes": _wrap_with_labelling(places.volume_spikes),
    "early_vs_late_by_place": places.early_vs_late_by_place,
    "top_hashtags_per_place": hashtags.top_per_place,
    "trending_hashtags": hashtags.trending,
    "hashtag_pairs": hashtags.used_together,
    "hashtag_root_engagement": hashtags.root_engagement,
    "root_peak_rows": reposts.peak_rows,
    "retweet_cascades": reposts.cascades,
    "top_mentioned_accounts": accounts.top_mentioned,
    "mention_influence_rank": accounts.influence_rank,
    "mention_communities": accounts.communities,
}
