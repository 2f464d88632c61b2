"""Message channel constants, per-channel metrics and channel grouping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    get,
    lit,
    map_keys,
    size,
    when,
)

# Channel keys and the control group's variation name, as returned by the campaign service.
IOS = "ios_push"
ANDROID = "android_push"
WEBHOOK = "webhook"
EMAIL = "email"
IN_APP = "trigger_in_app_message"
CONTROL_GROUP = "Control Group"

# Maps each push channel to the prefix of its flattened counter columns.
PUSH_PLATFORMS = {IOS: "ios", ANDROID: "android"}

# Top-level fact columns populated by each non-push channel.
COUNTERS_BY_CHANNEL = {
    WEBHOOK: ("sent",),
    EMAIL: ("sent", "opens", "unique_opens", "clicks", "unique_clicks", "delivered"),
    IN_APP: ("impressions", "clicks", "first_button_clicks", "second_button_clicks"),
}

KNOWN_CHANNELS = (*PUSH_PLATFORMS, *COUNTERS_BY_CHANNEL)


def is_control(variation_name: Column) -> Column:
    """Return whether a variation is the control group. False for an unnamed variation."""
    return variation_name.eqNullSafe(CONTROL_GROUP)


def channel_family(channels: Column) -> Column:
    """Return ``push`` if any channel is push, else ``inappmsg`` if any is in-app, else the first."""
    return (
        when(arrays_overlap(channels, lit(list(PUSH_PLATFORMS))), "push")
        .when(array_contains(channels, IN_APP), "inappmsg")
        .otherwise(get(channels, 0))
    )


def channel_label(messages: Column) -> Column:
    """Join the keys of a channel map with commas, preserving their order in the response."""
    return array_join(map_keys(messages), ",")


def is_multi_channel(messages: Column) -> Column:
    """Return whether a channel map has multiple keys, including channels with no variations."""
    return size(messages) > 1
