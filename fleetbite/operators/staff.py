"""Staff analyses: payroll per truck and role, spans of control, reporting chains, and
truck owners derived from the staff list."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.schema import Tables
from fleetbite.session import ensure_checkpoint_dir


def payroll_by_truck(t: Tables) -> DataFrame:
    """Headcount, total and mean salary per (truck, role) as stored; nulls form groups."""
    return t.employee.groupBy("truck_id", "role").agg(
        F.countDistinct("employee_id").alias("headcount"),
        F.sum("emp_salary").cast("bigint").alias("total_salary"),
        F.avg("emp_salary").alias("avg_salary"),
    )


PAYROLL_BY_TRUCK_SQL = """
SELECT truck_id, role, COUNT(DISTINCT employee_id) AS headcount,
       CAST(SUM(emp_salary) AS BIGINT) AS total_salary, avg(emp_salary) AS avg_salary
FROM employee GROUP BY truck_id, role
"""


def span_of_control(t: Tables) -> DataFrame:
    """Direct reports per boss id, and whether that boss id names an employee."""
    ids = t.employee.select(F.col("employee_id").alias("boss_id"), F.lit(True).alias("_e")).distinct()
    return (
        t.employee.where(F.col("boss_id").isNotNull())
        .groupBy("boss_id").agg(F.count(F.lit(1)).alias("direct_reports"))
        .join(ids, "boss_id", "left")
        .select("boss_id", "direct_reports", F.coalesce("_e", F.lit(False)).alias("boss_exists"))
    )


SPAN_OF_CONTROL_SQL = """
SELECT e.boss_id, COUNT(*) AS direct_reports,
       e.boss_id IN (SELECT employee_id FROM employee) AS boss_exists
FROM employee e WHERE e.boss_id IS NOT NULL GROUP BY e.boss_id
"""


def reporting_chain(t: Tables) -> DataFrame:
    """Follow each employee's bosses to the top: the top id, the steps taken and whether the
    chain is broken (a boss id naming no employee, or a cycle, which gives null top and depth).

    Pointer jumping: every row holds the employee reached so far and the steps taken; each
    round joins the unfinished rows to the row of the employee they reached and jumps to
    where that one got, so the reach doubles per round and a chain of length L needs about
    log2(L) rounds. A chain still open after more steps than there are employees is a cycle.
    Each round is checkpointed to keep the plan short.
    """
    spark = t.employee.sparkSession
    ensure_checkpoint_dir(spark)
    emp = t.employee.select("employee_id", "boss_id").dropDuplicates(["employee_id"])
    ids = emp.select(F.col("employee_id").alias("boss_id"), F.lit(True).alias("_known"))
    start = emp.join(ids, "boss_id", "left").select(
        "employee_id",
        # the employee reached so far, and the steps taken to reach it
        F.when(F.col("_known"), F.col("boss_id")).otherwise(F.col("employee_id")).alias("at"),
        F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("steps"),
        # finished: the row has reached the top; broken: it stopped at an unknown boss id
        F.coalesce(F.col("_known").isNull(), F.lit(True)).alias("done"),
        (F.col("boss_id").isNotNull() & F.col("_known").isNull()).alias("broken"),
    ).checkpoint(eager=True)
    # A finished chain's `at` has a null or unknown boss: for rows still open we need the
    # current state of the employee they reached.
    state = start
    n = state.count()
    while True:
        open_rows = state.where(~F.col("done") & (F.col("steps") <= n))
        if open_rows.isEmpty():
            break
        nxt = state.select(
            F.col("employee_id").alias("at"), F.col("at").alias("_at"),
            F.col("steps").alias("_steps"), F.col("done").alias("_done"),
            F.col("broken").alias("_broken"),
        )
        jumped = open_rows.join(nxt, "at").select(
            "employee_id", F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_done").alias("done"), F.col("_broken").alias("broken"),
        )
        kept = state.join(open_rows.select("employee_id"), "employee_id", "left_anti")
        state = kept.unionByName(jumped).checkpoint(eager=True)
    cycle = ~F.col("done")
    return state.select(
        "employee_id",
        F.when(cycle, F.lit(None)).otherwise(F.col("at")).cast("bigint").alias("top_id"),
        F.when(cycle, F.lit(None)).otherwise(F.col("steps")).cast("int").alias("depth"),
        (cycle | F.col("broken")).alias("broken"),
    )


def subtree_payroll(t: Tables) -> DataFrame:
    """Number and total pay of everyone below each employee, at any distance.

    Every employee first stands for themselves and points to their boss. In each round, what an
    employee stands for is added to the one they point to, and the pointer jumps to where that
    one points, so the levels covered double. Employees whose chain of bosses returns to
    themselves have no people below them in a strict sense: `in_cycle`, with null figures. A
    missing salary counts as zero, and a boss id that names no employee as no boss.
    """
    ensure_checkpoint_dir(t.employee.sparkSession)
    staff = t.employee.select("employee_id", "boss_id", "emp_salary").dropDuplicates(["employee_id"])
    bosses = staff.select(F.col("employee_id").alias("boss_id"), F.col("employee_id").alias("up"))
    pay = F.coalesce("emp_salary", F.lit(0)).cast("decimal(38,0)")
    state = staff.join(bosses, "boss_id", "left").select(
        "employee_id", "up", F.lit(1).cast("decimal(38,0)").alias("people"), pay.alias("pay")).checkpoint()
    levels, n = 1, state.count()
    # After as many levels as there are employees, only those below or on a cycle still point up.
    while levels <= n and not state.where("up is not null").isEmpty():
        gained = state.where("up is not null").groupBy(F.col("up").alias("employee_id")).agg(
            F.sum("people").alias("more_people"), F.sum("pay").alias("more_pay"))
        jumps = state.select(F.col("employee_id").alias("up"), F.col("up").alias("next"))
        state = (state.join(jumps, "up", "left").join(gained, "employee_id", "left").select(
            "employee_id", F.col("next").alias("up"),
            (F.col("people") + F.coalesce("more_people", F.lit(0))).cast("decimal(38,0)").alias("people"),
            (F.col("pay") + F.coalesce("more_pay", F.lit(0))).cast("decimal(38,0)").alias("pay")).checkpoint())
        levels *= 2
    # That far up a chain without a top lies the cycle itself, and every member of it is reached.
    cycle = state.where("up is not null").select(F.col("up").alias("employee_id"), F.lit(True).alias("in_cycle")).distinct()
    own = staff.select("employee_id", pay.alias("own"))
    below = ~F.col("in_cycle")
    return (state.join(cycle, "employee_id", "left").fillna(False, ["in_cycle"]).join(own, "employee_id").select(
        "employee_id", F.when(below, F.col("people") - 1).cast("bigint").alias("people_below"),
        F.when(below, F.col("pay") - F.col("own")).cast("bigint").alias("pay_below"), "in_cycle"))


def assign_owners(t: Tables) -> DataFrame:
    """Each truck's owner derived from staff: the greatest employee id of that truck with role
    exactly 'Owner' and no boss; null when there is none. Stored owner_id is ignored."""
    owners = (
        t.employee.where((F.col("role") == "Owner") & F.col("boss_id").isNull())
        .groupBy("truck_id").agg(F.max("employee_id").alias("owner_id"))
    )
    return t.truck.select("truck_id").join(owners, "truck_id", "left").select("truck_id", "owner_id")


ASSIGN_OWNERS_SQL = """
SELECT t.truck_id, (SELECT max(e.employee_id) FROM employee e
                    WHERE e.truck_id = t.truck_id AND e.role = 'Owner' AND e.boss_id IS NULL)
       AS owner_id
FROM truck t
"""


def owner_consistency(t: Tables) -> DataFrame:
    """Trucks whose recorded owner differs from the owner derived from the staff list."""
    derived = assign_owners(t).withColumnRenamed("owner_id", "derived_owner_id")
    ids = t.employee.select(F.col("employee_id").alias("recorded_owner_id"), F.lit(True).alias("_e")).distinct()
    return (
        t.truck.select("truck_id", F.col("owner_id").alias("recorded_owner_id"))
        .join(derived, "truck_id", "left")
        .where(~F.col("recorded_owner_id").eqNullSafe(F.col("derived_owner_id")))
        .join(ids, "recorded_owner_id", "left")
        .select(
            "truck_id", "recorded_owner_id", "derived_owner_id",
            F.when(F.col("recorded_owner_id").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce("_e", F.lit(False))).alias("recorded_is_employee"),
        )
    )


OWNER_CONSISTENCY_SQL = """
WITH d AS (""" + ASSIGN_OWNERS_SQL + """)
SELECT t.truck_id, t.owner_id AS recorded_owner_id, d.owner_id AS derived_owner_id,
       CASE WHEN t.owner_id IS NULL THEN NULL
            ELSE t.owner_id IN (SELECT employee_id FROM employee) END AS recorded_is_employee
FROM truck t JOIN d ON t.truck_id = d.truck_id
WHERE t.owner_id IS DISTINCT FROM d.owner_id
"""
