"""Scaling tests for the referential integrity audit on a synthetic star schema."""

from playmart.plans.star import DerivedStar
from playmart.quality.integrity import audit_orphans
from tests import made_up
from tests.comparing import to_tuples


def test_audit_avoids_join_fanout_on_duplicate_titles(spark, no_broadcast, monkeypatch):
    monkeypatch.delattr(DerivedStar, "plays")
    songs = [made_up.song(song_id=f"s{n}", artist_id=f"a{n}") for n in range(300)] + [
        made_up.song(title="Unplayed")
    ]
    events = [
        made_up.event(
            userid=str(n % 2), firstname="Ann" if n % 2 else None, ts=1000 * n
        )
        for n in range(400)
    ]
    audit_rows = sorted(
        to_tuples(audit_orphans(DerivedStar(made_up.history(spark, events, songs))))
    )
    assert audit_rows == [
        ("artists", 0, 0, 1),
        ("songs", 0, 0, 1),
        ("time", 0, 0, 0),
        ("users", 60_000, 0, 0),
    ]
