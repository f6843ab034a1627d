WITH {{_candle_ctes}},
horizons AS (SELECT range AS h FROM range(1, 121)),
{{_forward_returns_ctes}},
arrays AS (
    SELECT symbol, "interval", "date", open_time, list(label ORDER BY h) AS r
    FROM labelled GROUP BY symbol, "interval", "date", open_time
)
SELECT symbol, "interval", "date", open_time,
       r[1] AS return_1m, r[2] AS return_2m, r[3] AS return_3m, r[4] AS return_4m, r[5] AS return_5m,
       r[6] AS return_6m, r[7] AS return_7m, r[8] AS return_8m, r[9] AS return_9m, r[10] AS return_10m,
       r[11] AS return_11m, r[12] AS return_12m, r[13] AS return_13m, r[14] AS return_14m, r[15] AS return_15m,
       r[16] AS return_16m, r[17] AS return_17m, r[18] AS return_18m, r[19] AS return_19m, r[20] AS return_20m,
       r[21] AS return_21m, r[22] AS return_22m, r[23] AS return_23m, r[24] AS return_24m, r[25] AS return_25m,
       r[26] AS return_26m, r[27] AS return_27m, r[28] AS return_28m, r[29] AS return_29m, r[30] AS return_30m,
       r[31] AS return_31m, r[32] AS return_32m, r[33] AS return_33m, r[34] AS return_34m, r[35] AS return_35m,
       r[36] AS return_36m, r[37] AS return_37m, r[38] AS return_38m, r[39] AS return_39m, r[40] AS return_40m,
       r[41] AS return_41m, r[42] AS return_42m, r[43] AS return_43m, r[44] AS return_44m, r[45] AS return_45m,
       r[46] AS return_46m, r[47] AS return_47m, r[48] AS return_48m, r[49] AS return_49m, r[50] AS return_50m,
       r[51] AS return_51m, r[52] AS return_52m, r[53] AS return_53m, r[54] AS return_54m, r[55] AS return_55m,
       r[56] AS return_56m, r[57] AS return_57m, r[58] AS return_58m, r[59] AS return_59m, r[60] AS return_60m,
       r[61] AS return_61m, r[62] AS return_62m, r[63] AS return_63m, r[64] AS return_64m, r[65] AS return_65m,
       r[66] AS return_66m, r[67] AS return_67m, r[68] AS return_68m, r[69] AS return_69m, r[70] AS return_70m,
       r[71] AS return_71m, r[72] AS return_72m, r[73] AS return_73m, r[74] AS return_74m, r[75] AS return_75m,
       r[76] AS return_76m, r[77] AS return_77m, r[78] AS return_78m, r[79] AS return_79m, r[80] AS return_80m,
       r[81] AS return_81m, r[82] AS return_82m, r[83] AS return_83m, r[84] AS return_84m, r[85] AS return_85m,
       r[86] AS return_86m, r[87] AS return_87m, r[88] AS return_88m, r[89] AS return_89m, r[90] AS return_90m,
       r[91] AS return_91m, r[92] AS return_92m, r[93] AS return_93m, r[94] AS return_94m, r[95] AS return_95m,
       r[96] AS return_96m, r[97] AS return_97m, r[98] AS return_98m, r[99] AS return_99m, r[100] AS return_100m,
       r[101] AS return_101m, r[102] AS return_102m, r[103] AS return_103m, r[104] AS return_104m, r[105] AS return_105m,
       r[106] AS return_106m, r[107] AS return_107m, r[108] AS return_108m, r[109] AS return_109m, r[110] AS return_110m,
       r[111] AS return_111m, r[112] AS return_112m, r[113] AS return_113m, r[114] AS return_114m, r[115] AS return_115m,
       r[116] AS return_116m, r[117] AS return_117m, r[118] AS return_118m, r[119] AS return_119m, r[120] AS return_120m
FROM arrays
