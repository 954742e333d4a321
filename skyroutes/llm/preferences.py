"""Preference data from pairs of conversations: a shared prompt and two masked completions.

The turns that the chosen and the rejected conversation have in common at
their start are rendered once, as the prompt.  What follows differs and
becomes the two completions.  Only assistant text in a completion is trained
on; its mask lists the character ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns that one output row holds; a longer conversation continues on further rows.
BLOCK_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"
_TURN = "array<struct<turn:int,role:string,text:string>>"


def _plain(value: str) -> str:
    """SQL that breaks up markers inside a value, so that they stay text."""
    return f"replace(replace({value}, '{START}', '<| im_start |>'), '{END}', '<| im_end |>')"


#: A role is one line, or text after its end would pass for what was said.
_ROLE = f"translate({_plain('t.role')}, '\\r\\n', '  ')"


def _rendered(turns: str) -> Column:
    """The turns as one string."""
    return F.expr(f"array_join(transform({turns}, t -> concat('{START}', {_ROLE}, '\\n', {_plain('t.text')}, '{END}\\n')), '')")


def _mask(turns: str) -> Column:
    """Ranges of the rendered string that hold assistant text and its end marker."""
    one = _plain("t.text")
    head = f"{len(START) + 1} + length({_ROLE})"
    return F.expr(
        f"aggregate({turns}, named_struct('at', 0, 'out', cast(array() as array<struct<start:int,end:int>>)), (a, t) -> named_struct("
        f"'at', a.at + {head} + length({one}) + {len(END) + 1}, 'out', if(t.role = 'assistant', array_append(a.out, named_struct("
        f"'start', a.at + {head}, 'end', a.at + {head} + length({one}) + {len(END)})), a.out)), a -> a.out)"
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """Rows of ``pair_id, side, turn, role, text`` (side ``chosen`` or ``rejected``) as preference records.

    Returns ``pair_id, block, prompt, chosen, rejected, chosen_mask,
    rejected_mask, prompt_turns``.  Turns count from the pair's first; up to 64
    of them are one row, block 0; a longer pair continues in the next blocks, to be joined in order, so no
    conversation has to fit one row.  Of rows with the same pair, side and turn
    the smallest role and text count.  A null role is ``user``, a null text is
    empty, and rows without a pair, turn or known side are left out.  Pairs
    whose sides are equal have no completions and are dropped, as is nothing
    else: a side that ends early gives an empty completion.
    """
    clean = turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')").select(
        "pair_id", "turn", "side", F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
    )
    both = clean.groupBy("pair_id", "turn").agg(
        F.min(F.when(F.col("side") == "chosen", F.col("said"))).alias("chosen"),
        F.min(F.when(F.col("side") == "rejected", F.col("said"))).alias("rejected"),
    )
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    parting = both.groupBy("pair_id").agg(F.min("turn").alias("first"), F.min(F.when(differs, F.col("turn"))).alias("parting")).where("parting is not null")
    turn = {side: F.struct(F.col("turn").cast("int").alias("turn"), f"{side}.role", f"{side}.text") for side in ("chosen", "rejected")}
    shared = F.col("turn") < F.col("parting")
    blocks = (
        both.join(parting, "pair_id")
        .groupBy("pair_id", F.floor((F.col("turn") - F.col("first")) / BLOCK_TURNS).alias("block"))
        .agg(
            F.array_sort(F.collect_list(F.when(shared, turn["chosen"]))).cast(_TURN).alias("p"),
            *(F.array_sort(F.collect_list(F.when(~shared & F.col(s).isNotNull(), turn[s]))).cast(_TURN).alias(s[0]) for s in turn),
        )
    )
    return blocks.select(
        "pair_id", "block", _rendered("p").alias("prompt"), _rendered("c").alias("chosen"), _rendered("r").alias("rejected"),
        _mask("c").alias("chosen_mask"), _mask("r").alias("rejected_mask"), F.size("p").alias("prompt_turns"),
    )
