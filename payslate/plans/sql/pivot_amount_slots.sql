SELECT *
FROM (SELECT bpronro, ternro, confnrocol, valor FROM request_employee LEFT JOIN amount_slot USING (bpronro, ternro))
PIVOT (max(valor) FOR confnrocol IN (
    10 AS a10, 13 AS a13, 18 AS a18, 19 AS a19, 20 AS a20, 21 AS a21, 22 AS a22, 23 AS a23, 24 AS a24, 26 AS a26,
    27 AS a27, 28 AS a28, 29 AS a29, 30 AS a30, 31 AS a31, 32 AS a32, 33 AS a33, 38 AS a38, 39 AS a39, 63 AS a63,
    64 AS a64, 65 AS a65, 66 AS a66, 68 AS a68, 69 AS a69, 70 AS a70, 71 AS a71, 72 AS a72, 73 AS a73, 74 AS a74,
    77 AS a77, 78 AS a78, 79 AS a79, 80 AS a80, 81 AS a81, 82 AS a82, 84 AS a84, 85 AS a85, 86 AS a86, 87 AS a87,
    88 AS a88, 89 AS a89, 90 AS a90, 91 AS a91, 92 AS a92, 93 AS a93, 94 AS a94, 97 AS a97, 98 AS a98, 100 AS a100,
    101 AS a101, 102 AS a102, 2027 AS a2027, 2029 AS a2029, 2097 AS a2097, 2098 AS a2098, 2100 AS a2100, 2102 AS a2102
))
