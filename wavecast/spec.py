"""Questionnaire layout: item batteries, slot pairing rules and scoring constants.

Everything here describes the survey, not the engine.  The values are the
questionnaire's own and must stay as they are for scores to be comparable
with earlier waves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Wave numbering: crt = (year - WAVE_BASE_YEAR) * 12 + month.
WAVE_BASE_YEAR = 2015

# Agreement batteries (slot-1 prefix -> item suffixes), answered 1..7 with 99 "don't know".
BATTERIES: dict[str, tuple[int, ...]] = {
    "q320": tuple(range(1, 25)),
    "q215": (3, 4, 5, 6, 7, 8, 10),
    "q410": (1, 2, 3, 5, 6),
    "q800": tuple(range(2, 10)),
}

# Pulse (headline) items, slot 1.
PULSE_ITEMS = ("q305_1", "q305_2", "q305_3", "q305_4")

# Optional slot-1 items that are scored but neither paired, rolled nor imputed.
OPTIONAL_ITEMS = ("q360_1", "q360_2", "q360_3", "q710a_1", "q710a_2", "q710a_3")

# Media-exposure items of slot 1 (q600a plus q600_<n>).
TOUCHPOINT_ITEMS = (4, 6, 10, 14, 16, 18, 19, 20, 21, 22, 33, 34, 35)

# Touchpoint groups: flag name -> q600 item numbers (0 stands for q600a).
TOUCHPOINT_GROUPS: dict[str, tuple[int, ...]] = {
    "tp_direct": (16, 0),
    "tp_earned": (10, 14, 21, 22, 33),
    "tp_owned": (4, 6, 18),
    "tp_paid": (19, 20, 34),
}

# Audience flag stems per slot: stakeholder_<stem>1 / stakeholder_<stem>2.
AUDIENCE_FLAG_STEMS = ("gp", "inv", "emp", "cust")

# Country standardisation: score = (((x - 1) / 6 * 100 - cm) / csd) * SCALE_SD + SCALE_MEAN.
SCALE_SD = 24.1109
SCALE_MEAN = 69.3488470

# Raking weight cap: weights above CAP_TEST are set to CAP_VALUE (sic).
CAP_TEST = 3.3
CAP_VALUE = 3.33

# Pulse bands: upper bounds of bands 1..4; above the last is band 5, null is band 1.
PULSE_BAND_BOUNDS = (40.0, 60.0, 70.0, 80.0)

# Familiarity answer codes and the codes labelled familiar.
FAMILIARITY_CODES = (1, 2, 3, 4, 5, 6, 7, 99)
FAMILIAR_CODES = (4, 5, 6, 7)
DONT_KNOW = 99

# Global id layout: BASE + crt*1e10 + country*1e9 + rank*1e7 + slot*1e6 + index.
GLOBAL_ID_BASE = 5_000_000_000_000
GLOBAL_ID_WAVE = 10_000_000_000
GLOBAL_ID_COUNTRY = 1_000_000_000
GLOBAL_ID_RANK = 10_000_000
GLOBAL_ID_SLOT = 1_000_000

# Scores that take part in three-wave rolling: pulse and these batteries.
ROLLED_BATTERIES = ("q320", "q215", "q410", "q800")

# Modelling sample size per (wave, rating, audience) and default seed.
MODELING_SAMPLE_SIZE = 100
MODELING_SAMPLE_SEED = 617

# EM imputation stopping rule.
EM_MAX_ITER = 500
EM_EPS = 1e-3

# Raking stopping rule.
RAKE_MAX_SWEEPS = 1000
RAKE_TOL = 1e-10

# ESG factors on item scores: factor -> ((weight, battery item), ...); pillars are factor means.
ESG_FACTORS: dict[str, tuple[tuple[float, str], ...]] = {
    "env_f1": ((0.5, "q800_5"), (0.5, "q800_9")),
    "env_f2": ((0.6, "q320_14"), (0.4, "q320_16")),
    "env_f3": ((0.4, "q320_15"), (0.6, "q800_8")),
    "social_f1": ((0.5, "q800_3"), (0.5, "q800_2")),
    "social_f2": ((0.5, "q320_9"), (0.5, "q320_10")),
    "social_f3": ((1.0, "q320_8"),),
    "gov_f1": ((0.5, "q800_7"), (0.5, "q800_6")),
    "gov_f2": ((0.5, "q320_11"), (0.5, "q320_12")),
    "gov_f3": ((0.6, "q320_13"), (0.4, "q800_4")),
}
ESG_PILLARS = ("env", "social", "gov")


def battery_items(prefix: str) -> list[str]:
    return [f"{prefix}_{n}" for n in BATTERIES[prefix]]


def all_battery_items() -> list[str]:
    return [item for prefix in BATTERIES for item in battery_items(prefix)]


def slot2_prefix(prefix: str) -> str:
    """Slot-2 battery prefix: the fourth character plus one (q320 -> q321)."""
    return prefix[:3] + str(int(prefix[3]) + 1) + prefix[4:]


def score_name(item: str) -> str:
    """Standardised score column of an item: q320_1 -> q320_1r_g_reb."""
    return f"{item}r_g_reb"


def score_columns(with_optional: bool = False) -> list[str]:
    cols = ["pulse_g_reb"] + [score_name(i) for i in all_battery_items()]
    if with_optional:
        cols += [score_name(i) for i in OPTIONAL_ITEMS]
    return cols


def rolled_score_columns() -> list[str]:
    return ["pulse_g_reb"] + [
        score_name(i) for p in ROLLED_BATTERIES for i in battery_items(p)
    ]


@dataclass(frozen=True)
class PairingSpec:
    """How slot-2 columns of a wide delivery map onto slot-1 names.

    prefix_pairs: slot-2 prefix -> slot-1 prefix, applied to ``<prefix>_<rest>``.
    digit_stems: names ending in 2 whose slot-1 twin ends in 1 (``company2``).
    fixed_pairs: explicit slot-2 -> slot-1 names.
    slot1_only: slot-1 columns with no slot-2 source; null in slot 2.
    """

    prefix_pairs: dict[str, str]
    digit_stems: tuple[str, ...]
    fixed_pairs: dict[str, str] = field(default_factory=dict)
    slot1_only: tuple[str, ...] = ()

    def slot1_name(self, col: str) -> str | None:
        if col in self.fixed_pairs:
            return self.fixed_pairs[col]
        for p2, p1 in self.prefix_pairs.items():
            if col.startswith(p2 + "_"):
                return p1 + col[len(p2):]
        for stem in self.digit_stems:
            if col == stem + "2":
                return stem + "1"
        return None


# Main feed: q306 -> q305, q321 -> q320, ..., q601 -> q600, company2 -> company1, ...
MAIN_PAIRING = PairingSpec(
    prefix_pairs={
        slot2_prefix(p): p for p in ("q305", "q320", "q215", "q410", "q420", "q600", "q605", "q800")
    },
    digit_stems=(
        "company", "globalcompany", "new_industry", "industry_index",
        *[f"stakeholder_{s}" for s in AUDIENCE_FLAG_STEMS],
    ),
    fixed_pairs={"q601a": "q600a", "q207oe": "q206oe"},
    slot1_only=(*OPTIONAL_ITEMS, "stakeholder_sum1"),
)

# Regional feed: q306 -> q305, q321_selected -> q320_selected, company2 -> company1, ...
REGIONAL_PAIRING = PairingSpec(
    prefix_pairs={"q306": "q305", "q321_selected": "q320_selected"},
    digit_stems=("company", "globalcompany", "industry"),
    fixed_pairs={"aus_trust_a": "aus_trust"},
)

# Regional feed names -> common names, applied after stacking.
REGIONAL_RENAMES = {
    "status": "respstatus",
    "age_ori_1": "age_ori",
    "coderesp_1": "coderesp",
    "industry1": "new_industry1",
    "s105fieldeda": "s105fielded",
}
