"""Words that MySQL 8 reserves, so a column of that name must be quoted or renamed."""

from itertools import combinations

# The words in alphabetical order, without the families below.
WORDS = """
accessible add all alter analyze and as asc asensitive before between binary blob both by call cascade case change char character check
collate column condition constraint continue convert create cross cube current_user cursor database databases dec decimal declare default
delayed delete desc describe deterministic distinct distinctrow div double drop dual each else elseif enclosed escaped exists exit explain
false fetch float for force foreign from fulltext function generated get grant group grouping groups having high_priority if ignore in
index infile inner inout insensitive insert int integer interval into io_after_gtids io_before_gtids is iterate join key keys kill lateral
leading leave left like limit linear lines load localtime localtimestamp lock long loop low_priority master_bind
master_ssl_verify_server_cert match maxvalue mod modifies natural not no_write_to_binlog null numeric of on optimize optimizer_costs option
optionally or order out outer outfile over partition precision primary procedure purge range read reads read_write real recursive
references regexp release rename repeat replace require resignal restrict return revoke right rlike rows schema schemas select sensitive
separator set show signal spatial specific sql sqlexception sqlstate sqlwarning sql_big_result sql_calc_found_rows sql_small_result ssl
starting stored straight_join system table terminated then to trailing trigger true undo union unique unlock unsigned update usage use
using values varbinary varchar varcharacter varying virtual when where while window with write xor zerofill
""".split()

RESERVED = frozenset([
    *WORDS,
    # Interval units from a larger to a smaller one.
    *map("_".join, combinations(["day", "hour", "minute", "second", "microsecond"], 2)), "year_month",
    *[f"{size}int" for size in ("big", "medium", "middle", "small", "tiny")],
    *[f"{size}{kind}" for size in ("long", "medium", "tiny") for kind in ("blob", "text")],
    *[f"{clock}_{part}" for clock in ("current", "utc") for part in ("date", "time", "timestamp")],
])
