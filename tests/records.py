"""Helpers for building synthetic network traffic records."""


def make_connections(*records):
    """Build connection rows from ``(imsi, ts, peer or apn)`` tuples with an optional volume."""
    rows = []
    for conn_id, (imsi, ts, peer_or_apn, *volume) in enumerate(records):
        if isinstance(peer_or_apn, int):
            rows.append(
                (conn_id, imsi, ts, "GSM", "voice", peer_or_apn, None, 90, None, ts)
            )
        else:
            rows.append(
                (
                    conn_id,
                    imsi,
                    ts,
                    "GPRS",
                    "pdp",
                    None,
                    peer_or_apn,
                    9,
                    sum(volume),
                    ts,
                )
            )
    return rows


def seen(imsi, ts, cellid, lac=1):
    """Build a position row, using the cell ID as the latitude."""
    return imsi, ts, 1, lac, cellid, cellid, 0.0, ts
