WITH p AS (SELECT DISTINCT dataset, bas_ym FROM api_pages),
titles(dataset, title) AS (VALUES
  ('getLifeInsuCompGeneInfo', '생보_일반현황_임직원 및 설계사 현황'),
  ('getLifeInsuCompFinaInfo', '생보_재무현황_요약재무상태표(자산-전체)'),
  ('getLifeInsuCompMajoBusiActi', '생보_주요영업활동_신계약'),
  ('getLifeInsuCompKeyManaIndi', '생보_주요경영지표_자본적정성'),
  ('getNonlInsuCompGeneInfo', '손보_일반현황_임직원및설계사현황'),
  ('getNonlInsuCompFinaInfo', '손보_재무현황_요약재무상태표(자산-전체)'),
  ('getNonlInsuCompMajoBusiActi', '손보_주요영업활동_보험종류별 경과손해율'),
  ('getNonlInsuCompKeyManaIndi', '손보_주요경영지표_자본적정성'))
SELECT dataset, bas_ym, 'numOfRows' AS param_name, '500' AS param_value FROM p
UNION ALL SELECT dataset, bas_ym, 'resultType', 'json' FROM p
UNION ALL SELECT dataset, bas_ym, 'likeIsuCmpyOfrYm', bas_ym FROM p WHERE dataset IN ('getContractInfo', 'getLosCircumstance')
UNION ALL SELECT dataset, bas_ym, 'likeAtmbAcdnCnlsYm', bas_ym FROM p WHERE dataset = 'getVictimInfo'
UNION ALL SELECT p.dataset, p.bas_ym, 'title', t.title FROM p JOIN titles t ON p.dataset = t.dataset
UNION ALL SELECT p.dataset, p.bas_ym, 'basYm', p.bas_ym FROM p JOIN titles t ON p.dataset = t.dataset
