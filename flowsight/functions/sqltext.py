"""SQL snippets shared by the reference queries that check the operators.

The reference queries are plain SQL over tables registered under their own
names; they restate each result independently of the Spark code.
"""

# Label with surrounding white space removed and upper-cased (SQL text).
CANON_LABEL = r"upper(regexp_replace(label, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'))"

# 1 when a label normalises to the attack class, else 0 (SQL text).
IS_ATTACK = f"(CASE WHEN {CANON_LABEL} IN ('BENIGN', 'NORMAL', 'BENIGNO') THEN 0 ELSE 1 END)"


def normalized(negative: str = "BENIGN", positive: str = "ATTACK") -> str:
    """SQL text of the normalised label."""
    return (f"(CASE WHEN {CANON_LABEL} IN ('BENIGN', 'NORMAL', 'BENIGNO') "
            f"THEN '{negative}' ELSE '{positive}' END)")
