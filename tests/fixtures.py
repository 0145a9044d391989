"""Small hand-made tables: four months (0..3) instead of 34, clipped to [0, 20].

Every shop, item, category and sale here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from demandcast import schemas
from demandcast.config import HistoryConfig

FOUR_MONTHS = HistoryConfig(first_month=0, last_month=3)

CATEGORIES = [(0, "Посуда - Чашки"), (1, "Посуда XL - Котлы"), (2, "Ковры - Wool-Mix"), (3, "Монтаж полок"),
              (4, "Разное - Остатки")]
# Item 15 has an unknown category, so it is dropped from the item lookup.
GOODS = [(10, 'Cup "A", large', 0), (11, "B", 1), (12, "C", 2), (13, "D", 3), (14, "E", 4), (15, "F", 99)]
# Shop 4 has no sales, so its city gets no code.
SHOPS = [(0, "!Якутск Центр"), (1, "Якутск ТЦ"), (2, "СПб ТК"), (3, "Самара ТЦ"), (4, "Москва ТЦ")]
CATEGORY_NAMES = [("Посуда", "tableware"), ("Посуда XL", "tableware_xl"), ("Ковры", "carpets"), ("Монтаж полок", "fitting")]

# (line_id, date, month, shop, item, price, quantity); line_id gives file order.
_SALES = [
    (0, "05.01.2013", 0, 0, 10, 100.0, 2.0),
    (1, "02.01.2013", 0, 0, 10, 90.0, 3.0),
    (2, "10.02.2013", 1, 0, 10, 100.0, 25.0),
    (3, "11.02.2013", 1, 0, 10, 100.0, -7.0),
    (4, "03.04.2013", 3, 0, 10, 80.0, 1.0),
    (5, "07.03.2013", 2, 1, 11, 50.0, -1.0),
    (6, "08.04.2013", 3, 2, 12, 30.0, 4.0),
    (7, "08.04.2013", 3, 2, 12, 30.0, 4.0),
    (8, "15.01.2013", 0, 3, 13, 10.0, 15.0),
    (9, "16.01.2013", 0, 3, 13, 10.0, 15.0),
    (10, "20.02.2013", 1, 3, 14, 70.0, 1.0),
    (11, "21.02.2013", 1, 3, 14, 70.0, -1.0),
]


def _loaded(date: str) -> dt.datetime:
    d, m, y = (int(x) for x in date.split("."))
    return dt.datetime(y, m, d, 12, 0, 0)


SALES = [row + (_loaded(row[1]),) for row in _SALES]
REQUESTS = [(0, 0, 10), (1, 2, 12), (2, 4, 10), (3, 0, 11)]


def frames(spark):
    return {
        "sales": spark.createDataFrame(SALES, schemas.SALES),
        "goods": spark.createDataFrame(GOODS, schemas.GOODS),
        "item_categories": spark.createDataFrame(CATEGORIES, schemas.ITEM_CATEGORIES),
        "shops": spark.createDataFrame(SHOPS, schemas.SHOPS),
        "requests": spark.createDataFrame(REQUESTS, schemas.REQUESTS),
        "category_names": spark.createDataFrame(CATEGORY_NAMES, schemas.DICTIONARY),
    }
