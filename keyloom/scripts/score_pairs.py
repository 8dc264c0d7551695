"""Score listing pairs read as JSON lines on standard input.

Each input line is a JSON object with ``pair_id`` and the pair's similarity
features as text. Each output line is ``{"pair_id": ..., "score": ...,
"n_features": ...}``, where ``score`` is the mean of the readable values of
``desc_similarity``, ``title_similarity``, ``indoor_match_fraction`` and
``image_match_fraction`` (null when none is readable). One line out per line
in, in order.
"""

import json
import math
import sys

FEATURES = ("desc_similarity", "title_similarity", "indoor_match_fraction",
            "image_match_fraction")


def number(text):
    try:
        v = float(str(text).strip())
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def main() -> int:
    for line in sys.stdin:
        row = json.loads(line)
        vals = [v for v in (number(row.get(f)) for f in FEATURES) if v is not None]
        score = sum(vals) / len(vals) if vals else None
        sys.stdout.write(json.dumps({"pair_id": row.get("pair_id"), "score": score,
                                     "n_features": len(vals)}) + "\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
