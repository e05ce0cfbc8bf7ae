"""Column expressions used by the operators and jobs."""

from formcast.functions.columns import (
    game_token,
    home_flag,
    nan_to_null,
    opponent_of,
    primary_injury,
    team_totals,
    total_fumbles,
    whole_number,
)
from formcast.functions.lookback import prior_expanding_mean, prior_trailing_mean, prior_value

__all__ = [
    "game_token",
    "home_flag",
    "nan_to_null",
    "opponent_of",
    "primary_injury",
    "prior_expanding_mean",
    "prior_trailing_mean",
    "prior_value",
    "team_totals",
    "total_fumbles",
    "whole_number",
]
