"""Minimal CSV exports from the three source systems. All personal data is synthetic."""

from pathlib import Path

from tallymark.sources.lake import Lake
from tests.support import write_text

RAW_CSV_EXPORTS = {
    "crm": """customer_id,name,email,signup_date,city
1,Marla,marla@example.com,2020-01-01,Elm Ford
1,Marla,marla@example.com,01/01/2020,XX_CITY
2,"Quill, ""Odo""
c/o desk",N/A, 2020-01-02 , N/A
,Ilse,,2020-01-03,Far Bay
""",
    "billing": """transaction_id,customer_id,amount,transaction_date,status,received_on
10,1,50.00,2024-03-01,completed,2024-03-02
10,1,50.00,2024-03-01,completed,2024-03-09
11,9,2e1,2024-03-02 10:00:00,completed,2024-03-03
12,,5,2024-03-03,completed,2024-03-04
13,1,$1,2024-03-03,failed,2024-03-04
,1,7,someday,completed,2024-03-04
""",
    "analytics": """date,total_customers,total_revenue,avg_transaction
2024-03-01,1,100.00,50.00
2024-03-02,1,30.00,20.00
2024-03-05,2,8.00,4.00
""",
}


def write_raw_files(lake: Lake) -> None:
    for system, text in RAW_CSV_EXPORTS.items():
        write_text(Path(lake.path(f"raw/{system}/export.csv")), text)
