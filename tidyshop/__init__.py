"""tidyshop: turn raw marketplace exports into analysis-ready Spark tables.

The library is a set of composable ``DataFrame -> DataFrame`` functions:

* ``tidyshop.sources``    read the nine raw tables (declared schemas, null tokens,
                          file-order positions) and write CSV data sets;
* ``tidyshop.functions``  column expressions (text repair, date parsing, time spans,
                          distances);
* ``tidyshop.operators``  generic table operators (keep-first deduplication, range
                          filters, ordered aggregates, group-median imputation,
                          null-safe left joins, profiling, distributed ranks);
* ``tidyshop.plans``      the marketplace jobs built from them: the eight cleaners,
                          the wide master table, audits, analytics and the
                          end-to-end preparation run;
* ``tidyshop.streaming``  the same cleaning rules applied to files arriving as a
                          stream, with checkpointed state;
* ``tidyshop.models``     clustering and prediction on the prepared tables.

Everything is expressed with native Spark expressions so Catalyst plans it and the
same code runs on a laptop or a cluster.
"""

ORDER_COL = "_ord"
