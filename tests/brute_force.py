"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import hashlib
import re
from collections import defaultdict
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def is_held_out(digest: str) -> bool:
    return int(digest[:4], 16) % 5 == 0


def accepted_in_window(requests, limit, window) -> dict:
    """Map the id of each (client, time, id) to the client's prior accepted count in the window."""
    accepted_times, counts = defaultdict(list), {}
    for client, time, request_id in sorted(set(requests)):
        counts[request_id] = sum(
            time - accepted_at < window for accepted_at in accepted_times[client]
        )
        if counts[request_id] < limit:
            accepted_times[client].append(time)
    return counts


def parse_channel(fetch: dict):
    """Return the RSS channel element, or None for an invalid fetch. Tags keep namespace prefixes."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(fetch["response_body"] or "", True)
    except expat.ExpatError:
        return None
    root = builder.close()
    return (
        _find_child(root, "channel")
        if fetch["http_status"] == 200 and root.tag == "rss"
        else None
    )


def parse_podcast(fetch: dict, channel) -> dict:
    categories = filter(
        None,
        (
            _strip_whitespace(child.text)
            for child in _find_children(channel, "category")
        ),
    )
    image_urls = [
        _strip_whitespace(image.get("href"))
        for image in _find_children(channel, "itunes:image")
    ]
    return {
        "fetch_id": fetch["fetch_id"],
        "feed_url": fetch["feed_url"],
        "title": _find_text(channel, "title") or "Unknown Podcast",
        "description": _find_text(channel, "description"),
        "author": _find_text(channel, "itunes:author", "author", "managingEditor"),
        "language": _find_text(channel, "language") or "en",
        "category": ", ".join(list(categories)[:3]),
        "episode_count": len(_find_children(channel, "item")),
        "last_updated": _find_text(channel, "lastBuildDate"),
        "image_url": _find_text(_find_child(channel, "image"), "url")
        or next(iter(image_urls), ""),
        "website_url": _find_text(channel, "link"),
        "raw_content": fetch["response_body"][:50_000],
        "ingestion_timestamp": fetch["fetched_at"],
    }


def parse_episodes(fetch: dict, channel) -> list[dict]:
    episodes = []
    for position, item in enumerate(_find_children(channel, "item")[:50]):
        enclosures = (
            enclosure.attrib for enclosure in _find_children(item, "enclosure")
        )
        audio = next(
            (attrs for attrs in enclosures if "audio" in attrs.get("type", "").lower()),
            {},
        )
        episodes.append(
            {
                "fetch_id": fetch["fetch_id"],
                "item_position": position,
                "episode_id": md5(
                    f"{fetch['feed_url']}_{_find_text(item, 'guid') or position}"
                ),
                "podcast_feed_url": fetch["feed_url"],
                "title": _find_text(item, "title") or f"Episode {position + 1}",
                "description": _find_text(item, "description", "itunes:summary"),
                "pub_date": _find_text(item, "pubDate"),
                "duration": _find_text(item, "itunes:duration"),
                "episode_number": _parse_int(
                    _find_text(item, "itunes:episode"), position + 1
                ),
                "season_number": _parse_int(_find_text(item, "itunes:season"), 1),
                "audio_url": _strip_whitespace(audio.get("url")),
                "file_size": _parse_int(_strip_whitespace(audio.get("length")), 0),
            }
        )
    return episodes


def _find_children(element, tag: str) -> list:
    return [] if element is None else [child for child in element if child.tag == tag]


def _find_child(element, tag: str):
    return next(iter(_find_children(element, tag)), None)


def _strip_whitespace(text: str | None) -> str:
    return (text or "").strip(" \t\n\r\f\v")


def _find_text(element, *tags: str) -> str:
    first_matches = (_find_child(element, tag) for tag in tags)
    return next(
        filter(
            None,
            (
                _strip_whitespace(child.text)
                for child in first_matches
                if child is not None
            ),
        ),
        "",
    )


def _parse_int(text: str, default: int) -> int:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else default
