"""Translation tests on unseen entities and kinds of articles, against plain Python on rows made up here."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from sectio.operators import align as al
from sectio.operators import dictionary as dc
from sectio.operators import translation_quality as tq
from sectio.settings import EDITIONS

ROWS = "entity_id string, lang string, section string"


def test_translations_are_judged_on_unseen_entities(spark):
    """The same figures as from one dictionary for each fold, read in Python."""
    rng = random.Random(8)
    editions = EDITIONS[:3]
    rows = [(f"Q{e}", lang, f"{lang[:2]}{int(rng.triangular(0, 8, 1))}") for e in range(50)
            for lang in rng.sample(editions, 2) for _ in range(4)]
    has = defaultdict(set)
    for entity, lang, section in rows:
        has[entity, lang].add(section)
    want = Counter()
    for fold in range(tq.FOLDS):
        seen = spark.createDataFrame([r for r in rows if zlib.crc32(r[0].encode()) % tq.FOLDS != fold], ROWS)
        aligned = al.align(seen, 0.05, editions, ordered=False).cache()
        known = {("frequency", r[0], r[1], r[2]): r[3] for r in al.best_heading_match(aligned).collect()}
        for r in dc.one_to_one(aligned).collect():
            known["one_to_one", r.lang_a, r.lang_b, r.section_a] = r.section_b
            known["one_to_one", r.lang_b, r.lang_a, r.section_b] = r.section_a
        learned = dc.learned_translations(seen, aligned, 2)[0].collect()
        for r in sorted(learned, key=lambda r: (-round(r.probability, 6), r.target_section), reverse=True):
            known["learned", r.source_lang, r.target_lang, r.source_section] = r.target_section
        for (entity, source), sections in has.items():
            for target in editions:
                if zlib.crc32(entity.encode()) % tq.FOLDS != fold or source == target or not has.get((entity, target)):
                    continue
                for method in tq.METHODS:
                    found = [known.get((method, source, target, s)) for s in sections]
                    want[method, source, target, "cases"] += len(found)
                    want[method, source, target, "translated"] += sum(t is not None for t in found)
                    want[method, source, target, "correct"] += sum(t in has[entity, target] for t in found)
    got = tq.evaluate_translations(spark.createDataFrame(rows, ROWS), 0.05, 2, editions).collect()
    assert len(got) == 3 * 6
    for r in got:
        assert tuple(r)[3:] == tuple(want[(*tuple(r)[:3], c)] for c in ("cases", "translated", "correct")), r
    assert sum(r.n_correct for r in got) > 0
