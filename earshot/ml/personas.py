"""Personas for listener segments: names, lifetime values and suggested actions."""

from collections.abc import Mapping
from statistics import fmean
from typing import NamedTuple


class Persona(NamedTuple):
    name: str
    lifetime_value: float
    description: str
    suggested_actions: tuple[str, str, str, str]


# Each persona's suggested actions target the features that define it.
POWER_LISTENERS = Persona(
    "Power Listeners",
    150.0,
    "Play something on most days, finish it, and range over many genres, shows and devices",
    (
        "Keep their queue and playback position in step across devices",
        "Show them new podcasts first: their completions give the quickest first ratings",
        "Cap how often they hear the same advert, since they meet it most",
        "Look into any week in which their active days fall by half",
    ),
)
FOCUSED_ENTHUSIASTS = Persona(
    "Focused Enthusiasts",
    120.0,
    "Play something on most days and finish it, but nearly always from the same few shows",
    (
        "Download each new episode of their shows as soon as it is out",
        "Fill the gaps between releases from those shows' back catalogues",
        "Line up a similar show before one of theirs ends its season",
        "Let them support the makers of their main show directly",
    ),
)
CASUAL_EXPLORERS = Persona(
    "Casual Explorers",
    80.0,
    "Come by now and then and try many shows without settling on one",
    (
        "Ask them to follow a show right after they finish one of its episodes",
        "Prefer episodes that stand alone to the middle of a serial",
        "Put a genre that they have not tried into each list",
        "Remind them of shows that they finished once and never reopened",
    ),
)
REGULAR_LISTENERS = Persona(
    "Regular Listeners",
    90.0,
    "Return at a moderate pace to a short list of shows, mostly on one device",
    (
        "Have the next episode ready shortly before their peak hour",
        "Open the app on the episode that they left unfinished",
        "Suggest one neighbouring show at a time, of the length they are used to",
        "Tell them when a show of theirs changes its release day",
    ),
)
SELECTIVE_SAMPLERS = Persona(
    "Selective Samplers",
    30.0,
    "Leave most of the episodes that they start within the first tenth",
    (
        "Offer to jump past the introduction and opening adverts",
        "Show chapters and a summary before they press play",
        "Base their lists only on the few episodes that they stayed with",
        "Check their platform for playback faults, which look just like skips",
    ),
)
INFREQUENT_USERS = Persona(
    "Infrequent Users",
    25.0,
    "Listened on few days of the period, or on none",
    (
        "Write only when a show that they once finished has a new episode",
        "Ask for two or three interests, as there is too little listening to infer any",
        "Lead with their publisher's most heard shows",
        "Stop writing after three messages that bring no play",
    ),
)

FULL_DAY_SESSIONS = 5


def match_persona(means: Mapping[str, float]) -> Persona:
    """Return the first persona whose rule matches the segment's feature means."""
    intensity = means["sessions_per_day"] / FULL_DAY_SESSIONS
    engagement = fmean(
        [means["listening_frequency"], means["avg_completion_rate"], intensity]
    )
    diversity = fmean(
        means[f"{kind}_diversity"] for kind in ("genre", "content", "platform")
    )
    matches = {
        POWER_LISTENERS: engagement > 0.7 and diversity > 0.6,
        FOCUSED_ENTHUSIASTS: engagement > 0.7,
        CASUAL_EXPLORERS: engagement > 0.4 and diversity > 0.5,
        REGULAR_LISTENERS: engagement > 0.4,
        SELECTIVE_SAMPLERS: means["skip_rate"] > 0.7,
    }
    return next((persona for persona in matches if matches[persona]), INFREQUENT_USERS)
